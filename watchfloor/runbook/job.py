"""The job that rebuilds the runbook from past investigations."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from watchfloor.plans.repair import repair_and_validate_rules
from watchfloor.runbook.features import extract_features
from watchfloor.runbook.mining import mine_rules
from watchfloor.session import checkpoint
from watchfloor.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RULE_AUTHOR = "runbook-builder"

Step = Callable[[DataFrame], DataFrame]


class NoSoundRules(RuntimeError):
    """Raised when no draft rule has a valid plan."""


def build_runbook(
    warehouse: Warehouse, extract: Step = extract_features, draft: Step = mine_rules
) -> DataFrame:
    """Store each investigation's features, then draft and propose rules from them. Return the rules ordered by id.

    ``watchfloor.models`` provides LLM-backed implementations of ``extract`` and ``draft``.
    """
    features = warehouse.replace(
        "investigation_features", extract(warehouse["investigations"])
    )
    propose_rules(warehouse, draft(features))
    return warehouse["runbook_rules"].orderBy("rule_id")


def propose_rules(warehouse: Warehouse, drafts: DataFrame) -> DataFrame:
    """Overwrite the runbook with the valid ``drafts``, pending review. Return all drafts with their validation results.

    Approved rules are also removed: the new rules reuse their ids, and an approval must not carry over to an
    unreviewed rule. Invalid drafts and their validation errors are written to ``dropped_rules``. If no draft is
    valid, the existing runbook is left unchanged.
    """
    validation_results, proposed = _validate_drafts(warehouse, drafts)
    warehouse.replace("runbook_rules", proposed)
    return validation_results


def propose_additions(warehouse: Warehouse, drafts: DataFrame) -> DataFrame:
    """Append the valid ``drafts`` to the runbook, pending review, and return them. The drafts must have new ids."""
    if drafts.isEmpty():
        return warehouse["runbook_rules"].limit(0)
    return warehouse.append("runbook_rules", _validate_drafts(warehouse, drafts)[1])


def _validate_drafts(
    warehouse: Warehouse, drafts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all validation results and the valid drafts as proposed rules. Store invalid drafts with their errors."""
    validation_results = checkpoint(repair_and_validate_rules(drafts))
    valid_count, dropped_count = validation_results.selectExpr(
        "count_if(kept)", "count_if(NOT kept)"
    ).first()
    log.log(
        logging.WARNING if dropped_count else logging.INFO,
        "%d drafted rules are sound, %d dropped",
        valid_count,
        dropped_count,
    )
    warehouse.replace("dropped_rules", validation_results.where("NOT kept"))
    if not valid_count:
        raise NoSoundRules(
            f"none of {dropped_count} drafted rules has a valid plan; the table dropped_rules says why"
        )
    proposed = validation_results.where("kept").drop(
        "status", "created_by", "created_at", "reviewed_by", "reviewed_at"
    )
    audit_columns = (
        "'proposed' AS status",
        f"'{RULE_AUTHOR}' AS created_by",
        "current_timestamp() AS created_at",
        "NULL AS reviewed_by",
        "NULL AS reviewed_at",
    )
    return validation_results, proposed.selectExpr("*", *audit_columns)
