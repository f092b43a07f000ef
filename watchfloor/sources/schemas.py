"""Warehouse table definitions. Schemas are declared, never inferred, so bad data cannot change a column's type."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class Tables(Protocol):
    """Read-only access to tables by name, provided by a warehouse or a plain dict of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...

    def __contains__(self, name: str, /) -> bool: ...


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and layout. ``key`` identifies rows for upserts and updates; ``mutable`` lists updatable columns.

    A ``derived`` table is populated by the library's own jobs and reads as empty until then. Files are sorted by the
    first column in ``lookups`` and have Bloom filters for all of them. Rows matching ``open_when`` are still awaiting
    processing and are stored in a separate partition.
    """

    columns: str
    key: tuple[str, ...] = ()
    mutable: tuple[str, ...] = ()
    derived: bool = False
    lookups: tuple[str, ...] = ()
    open_when: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def casts(self, available_columns: Collection[str]) -> list[str]:
        """Return SQL casting each column to its declared type, with NULL for those not in ``available_columns``."""
        column_exprs = {
            name: f"`{name}`" if name in available_columns else "NULL"
            for name in self.schema.names
        }
        return [
            f"CAST({column_exprs[field.name]} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        ]

    @cached_property
    def changes(self) -> TableSpec:
        """The spec for this table's update records: the key and the mutable columns."""
        fields = (
            f"{name} {self.schema[name].dataType.simpleString()}"
            for name in (*self.key, *self.mutable)
        )
        return TableSpec(", ".join(fields), self.key)


ACTOR_FIELDS = (
    "actor_name string, aliases string, sophistication string, motivation string, origin_region string, "
    "first_seen date, last_seen date, is_active boolean"
)
CAMPAIGN_FIELDS = (
    "campaign_id string, campaign_name string, actor_id string, target_sector string, mitre_ttps string, "
    "severity string, status string, start_date date, end_date date"
)
_INDICATOR_FIELDS = (
    "indicator_id string, indicator_type string, indicator_value string, campaign_id string, confidence int, "
    "tlp string, source string, source_sensitivity string, first_seen date, last_seen date, is_active boolean"
)
_VERDICT_FIELDS = (
    "feed_type string, host string, url_status string, threat string, tags string, family string, "
    "payload_file_type string, payload_md5 string, payload_sha256 string, feed_reference string, date_added string"
)

# References the ``tool_outputs`` rows that make up a recommendation's evidence, in call order.
EVIDENCE_CALLS_TYPE = (
    "array<struct<tool string, argument string, call_id string, row_count bigint>>"
)
_OUTPUT_FIELDS = "call_id string, tool string, argument string, rank bigint, tie_break string, output string"

# External recommendations store their ``evidence`` inline as JSON. Those generated here use ``evidence_calls``.
_RECOMMENDATION_FIELDS = (
    "recommendation_id string, incident_id string, account_id string, indicator_value string, "
    "matched_rule_id string, recommended_play string, rationale string, evidence string, "
    f"recommended_at timestamp, recommended_by string, evidence_calls {EVIDENCE_CALLS_TYPE}"
)

TABLES = {
    # Threat intelligence
    "feed_records": TableSpec(
        "record_id bigint, pulled_at timestamp, kind string, body string"
    ),
    "threat_actors": TableSpec(f"actor_id string, {ACTOR_FIELDS}"),
    "campaigns": TableSpec(f"{CAMPAIGN_FIELDS}, actor struct<{ACTOR_FIELDS}>"),
    "indicators": TableSpec(
        _INDICATOR_FIELDS, lookups=("indicator_value", "indicator_id")
    ),
    "indicator_intel": TableSpec(
        f"indicator_id string, indicator_value string, {_VERDICT_FIELDS}",
        lookups=("indicator_value", "payload_md5", "payload_sha256"),
    ),
    "staged_feed_indicators": TableSpec(
        f"{_INDICATOR_FIELDS}, {_VERDICT_FIELDS}", derived=True
    ),
    "quarantined_feed_records": TableSpec(
        "record_id bigint, pulled_at timestamp, kind string, reason string, body string",
        derived=True,
    ),
    "url_statuses": TableSpec(
        "url string, url_status string", key=("url",), derived=True, lookups=("url",)
    ),
    "feed_register": TableSpec(
        "indicator_type string, indicator string, sightings bigint, first_record_id bigint, "
        "first_pulled_at timestamp, last_pulled_at timestamp",
        key=("indicator_type", "indicator"),
        derived=True,
        lookups=("indicator",),
    ),
    "enrichment_results": TableSpec(
        "enrichment_id string, indicator_id string, indicator_value string, query_status string, threat string, "
        "url_status string, tags string, payload_signature string, enriched_at timestamp, enriched_by string, "
        "source string",
        key=("indicator_value",),
        derived=True,
        lookups=("indicator_value",),
    ),
    # Account risk
    "accounts": TableSpec(
        "account_id string, customer_name string, email string, segment string, plan_tier string, "
        "region string, country string, signup_date date, status string",
        lookups=("account_id",),
    ),
    "risk_signals": TableSpec(
        "signal_id string, account_id string, signal_type string, signal_value double, weight double, "
        "observed_at timestamp",
        lookups=("account_id",),
    ),
    "account_risk_scores": TableSpec(
        "score_id string, account_id string, score_date date, risk_score int, risk_band string, "
        "model_version string, top_signal string",
        lookups=("account_id",),
    ),
    "account_actions": TableSpec(
        "action_id string, account_id string, action_type string, reason_summary string, taken_by string, "
        "taken_at timestamp, related_investigation_id string",
        lookups=("account_id",),
    ),
    "current_risk": TableSpec(
        "account_id string, score_id string, score_date date, risk_score int, risk_band string, top_signal string",
        key=("account_id",),
        derived=True,
        lookups=("account_id",),
    ),
    "exposures": TableSpec(
        "indicator_value string, account_id string, family string, hits bigint, first_seen timestamp, "
        "last_seen timestamp",
        key=("indicator_value", "account_id"),
        derived=True,
        lookups=("indicator_value",),
    ),
    "signal_bursts": TableSpec(
        "account_id string, window_start timestamp, signals bigint, signal_types bigint, max_value double",
        key=("account_id", "window_start"),
        derived=True,
        lookups=("account_id",),
    ),
    # Cases and the runbook
    "investigations": TableSpec(
        "investigation_id string, title string, analyst string, related_account_id string, status string, "
        "severity string, opened_at timestamp, closed_at timestamp, summary string, detailed_notes string, "
        "source_methods string"
    ),
    "investigation_features": TableSpec(
        "investigation_id string, related_account_id string, title string, severity string, "
        "symptoms array<string>, investigative_steps array<string>, containment_actions array<string>, "
        "outcome string, raw_reply string",
        derived=True,
    ),
    "runbook_rules": TableSpec(
        "rule_id string, name string, scenario_hint string, symptom_pattern string, action_plan string, "
        "rationale string, evidence_count int, confidence double, status string, created_by string, "
        "created_at timestamp, reviewed_by string, reviewed_at timestamp",
        key=("rule_id",),
        mutable=("status", "reviewed_by", "reviewed_at"),
        derived=True,
    ),
    "dropped_rules": TableSpec(
        "rule_id string, name string, action_plan string, problems array<string>",
        derived=True,
    ),
    # Triage
    "incidents": TableSpec(
        "incident_id string, created_at timestamp, narrative string, indicator_value string, "
        "indicator_type string, account_id string, status string, scenario_label string",
        key=("incident_id",),
        mutable=("status",),
        lookups=("incident_id", "indicator_value"),
        open_when="status = 'new'",
    ),
    "match_audit": TableSpec(
        "run_id string, decided_at timestamp, incident_id string, created_at timestamp, narrative string, "
        "account_id string, indicator_value string, matched_rule_id string, scenario_hint string, score double, "
        "matched_tokens array<string>, status string, recommended_play string, rationale string, "
        "calls array<struct<tool string, argument string, call_id string>>",
        derived=True,
    ),
    "tool_outputs": TableSpec(_OUTPUT_FIELDS, derived=True),
    "redacted_tool_outputs": TableSpec(_OUTPUT_FIELDS, derived=True),
    "triage_outcomes": TableSpec(
        "run_id string, incident_id string, created_at timestamp, account_id string, indicator_value string, "
        "matched_rule_id string, scenario_hint string, status string, recommended_play string, rationale string, "
        f"evidence_calls {EVIDENCE_CALLS_TYPE}",
        derived=True,
    ),
    "triage_recommendations": TableSpec(
        _RECOMMENDATION_FIELDS, derived=True, lookups=("incident_id",)
    ),
    "redacted_recommendations": TableSpec(
        f"{_RECOMMENDATION_FIELDS}, readable boolean, texts_masked int, scores_masked int",
        derived=True,
    ),
    "predicted_scenarios": TableSpec(
        "incident_id string, predicted_scenario string, confidence double", derived=True
    ),
    # Language models
    "model_replies": TableSpec(
        "prompt_id string, model string, attempts int, reply string, error string, run int, asked_at timestamp",
        key=("prompt_id",),
        derived=True,
        lookups=("prompt_id",),
        open_when="reply IS NULL",
    ),
    "model_runs": TableSpec(
        "run int, model string, answered bigint, reused bigint, unanswered bigint, asked_at timestamp",
        derived=True,
    ),
    # Users
    "memberships": TableSpec("`user` string, `group` string", derived=True),
    "conversations": TableSpec("conv_id bigint, turn bigint, role string, text string"),
}
