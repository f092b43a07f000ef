"""Redact stored evidence. Masks protect the source tables, but not data that a privileged job copied from them."""

from pyspark.sql import DataFrame

from watchfloor.cases.evidence import parse_evidence
from watchfloor.functions.jsontext import preserve_float_literals
from watchfloor.functions.sql import with_columns_evaluated_once, sql_string_list
from watchfloor.governance.masks import SCORE_FIELDS, TEXT_FIELDS, redact_cells
from watchfloor.governance.policy import GUEST
from watchfloor.operators.joins import filter_by_keys
from watchfloor.sources.warehouse import Warehouse
from watchfloor.tools.registry import TOOLS


def publish_redacted(warehouse: Warehouse) -> DataFrame:
    """Overwrite ``redacted_recommendations`` and the ``redacted_tool_outputs`` it references, and return the former.

    Every stored output row referenced by a recommendation is copied once per tool call. Tools are not rerun.
    """
    recommendations = warehouse["triage_recommendations"]
    call_ids = recommendations.selectExpr("explode(evidence_calls.call_id) AS call_id")
    warehouse.replace(
        "redacted_tool_outputs",
        filter_by_keys(warehouse.as_caller(GUEST)["tool_outputs"], "call_id", call_ids),
    )
    return warehouse.replace(
        "redacted_recommendations", redact_evidence(recommendations)
    )


def redact_evidence(recommendations: DataFrame) -> DataFrame:
    """Redact names, emails and scores from every row of each recommendation's ``evidence``.

    Evidence is reserialized from its parsed form. Unparseable evidence is withheld entirely, with
    ``readable`` false, because it may contain sensitive values. The counts include the rows of ``evidence_calls``.
    """
    redacted_rows = f"transform(rows, cells -> {redact_cells('cells')})"

    def count_occurrences(fields: tuple[str, ...]) -> str:
        count_per_row = (
            f"size(array_intersect(map_keys(cells), array({sql_string_list(fields)})))"
        )
        inline_count = f"aggregate(flatten(map_values(tools)), 0, (total, cells) -> total + {count_per_row})"
        branches = " ".join(
            f"WHEN '{name}' THEN {len(set(fields) & set(tool.outputs))}"
            for name, tool in TOOLS.items()
        )
        referenced_count = f"aggregate(evidence_calls, 0L, (total, call) -> total + call.row_count * CASE call.tool {branches} END)"
        return f"int(coalesce({inline_count}, {referenced_count}, 0))"

    parsed_df = with_columns_evaluated_once(
        recommendations,
        tools=parse_evidence(preserve_float_literals("evidence"), "variant"),
    )
    return parsed_df.selectExpr(
        "* EXCEPT (evidence, tools)",
        f"to_json(transform_values(tools, (tool, rows) -> {redacted_rows})) AS evidence",
        "tools IS NOT NULL OR evidence_calls IS NOT NULL AS readable",
        f"{count_occurrences(TEXT_FIELDS)} AS texts_masked",
        f"{count_occurrences(SCORE_FIELDS)} AS scores_masked",
    )
