"""Domain constants: symptoms, plays, plan actions and known threat scenarios."""

from dataclasses import dataclass

# Behaviour that detectors and analysts report.
SYMPTOMS = (
    "credential_stuffing",
    "impossible_travel",
    "data_staging",
    "mass_file_download",
    "new_device_burst",
    "mfa_fatigue",
    "off_hours_admin",
    "geo_velocity",
    "anomalous_share_external",
    "suspicious_oauth_grant",
    "api_token_abuse",
    "bulk_account_creation",
    "malware_callback",
)

# Containment measures that triage may recommend.
PLAYS = (
    "account_suspended",
    "rate_limited",
    "forced_password_reset",
    "mfa_enforced",
    "manual_review",
    "external_sharing_disabled",
    "session_revoked",
    "cleared_no_action",
)

# Maps each investigation tool to the name of its only parameter, in evidence display order.
TOOL_PARAMETERS = {
    "enrich_indicator": "indicator",
    "pivot_indicator": "indicator",
    "blast_radius": "indicator",
    "get_account_risk": "account_id",
    "get_account_actions": "account_id",
}

# A plan step either calls a tool or states the decision.
DECISION_ACTION = "recommend_action"
ACTIONS = (*TOOL_PARAMETERS, DECISION_ACTION)

# Tools that count as investigative steps when mentioned in case notes.
INVESTIGATIVE_STEPS = (
    "get_account_risk",
    "blast_radius",
    "enrich_indicator",
    "pivot_indicator",
)

# Sentinel rule ID for incidents that no approved rule covers.
NO_RULE = "NONE"

# The ``recommended_by`` value for recommendations generated by an LLM without a rule.
AGENT_NAME = "triage-agent"


@dataclass(frozen=True)
class Scenario:
    """An incident type with its symptoms, investigation tools and expected play."""

    name: str
    symptoms: tuple[str, ...]
    tools: tuple[str, ...]
    play: str


_ACCOUNT_TOOLS = ("get_account_risk",)
_ACCOUNT_AND_BLAST_RADIUS_TOOLS = ("get_account_risk", "blast_radius")
_ARTIFACT_TOOLS = ("enrich_indicator", "pivot_indicator", "blast_radius")

# The eight scenarios, in alphabetical order. Their plays are also the ground truth for triage scoring.
SCENARIOS = (
    Scenario(
        "account_takeover",
        ("impossible_travel", "mfa_fatigue"),
        _ACCOUNT_AND_BLAST_RADIUS_TOOLS,
        "forced_password_reset",
    ),
    Scenario(
        "api_token_abuse",
        ("api_token_abuse", "bulk_account_creation"),
        _ACCOUNT_TOOLS,
        "rate_limited",
    ),
    Scenario(
        "benign",
        ("new_device_burst", "geo_velocity"),
        _ACCOUNT_TOOLS,
        "cleared_no_action",
    ),
    Scenario(
        "credential_stuffing",
        ("credential_stuffing", "geo_velocity"),
        _ACCOUNT_TOOLS,
        "rate_limited",
    ),
    Scenario(
        "data_exfiltration",
        ("mass_file_download", "anomalous_share_external"),
        _ACCOUNT_AND_BLAST_RADIUS_TOOLS,
        "external_sharing_disabled",
    ),
    Scenario(
        "insider_activity",
        ("off_hours_admin", "data_staging"),
        _ACCOUNT_AND_BLAST_RADIUS_TOOLS,
        "manual_review",
    ),
    Scenario(
        "malware_delivery", ("malware_callback",), _ARTIFACT_TOOLS, "account_suspended"
    ),
    Scenario(
        "phishing_wave", ("suspicious_oauth_grant",), _ACCOUNT_TOOLS, "session_revoked"
    ),
)

EXPECTED_PLAYS = {scenario.name: scenario.play for scenario in SCENARIOS}
