"""Query tests on small inputs with hand-computed expected results. Each covers a boundary case and a null case."""

import json
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import at, to_multiset
from watchfloor.analytics import queries as analytics
from watchfloor.feed import queries as feed
from watchfloor.foundation import queries as foundation
from watchfloor.foundation.load import SOURCE_TIERS
from watchfloor.governance import queries as governance
from watchfloor.learning import queries as learning
from watchfloor.runbook import queries as runbook
from watchfloor.sources.schemas import TABLES
from watchfloor.tools import queries as tools
from watchfloor.triage import queries as triage

TICK = timedelta(microseconds=1)


def rows(columns, *values):
    return [
        dict(
            zip(columns.split(), row if isinstance(row, tuple) else (row,), strict=True)
        )
        for row in values
    ]


def day(day_of_month):
    return date(2026, 3, day_of_month)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the given rows to Parquet and runs a query. Other source tables are left empty."""

    def run_query(query, **tables):
        for name, records in (dict.fromkeys(SOURCE_TIERS, []) | tables).items():
            arrow_table = pa.Table.from_pylist(
                records, to_arrow_schema(TABLES[name].schema)
            )
            pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


SCORE_COLUMNS = "score_id account_id score_date risk_score risk_band"


def test_risk_at_incident_time(run):
    scores = rows(
        SCORE_COLUMNS,
        ("1", "A", day(2), 10, "low"),
        ("2", "A", day(4), 80, "high"),
        ("3", "B", None, 50, "medium"),
    )
    incidents = rows(
        "incident_id account_id created_at",
        *[("eve", "A", at(4) - TICK), ("midnight", "A", at(4)), ("early", "A", at(1))],
        *[("undated", "B", at(9)), ("nobody", None, at(9))],
    )
    assert to_multiset(
        run(
            analytics.risk_at_incident_time,
            account_risk_scores=scores,
            incidents=incidents,
        )
    ) == to_multiset(
        [
            ("eve", day(2), 10, "low", 80, "high"),
            ("midnight", day(4), 80, "high", 80, "high"),
            ("early", None, None, None, 80, "high"),
            ("undated", None, None, None, 50, "medium"),
            ("nobody", None, None, None, None, None),
        ]
    )


def test_monthly_risk_trend(run):
    scores = rows(
        SCORE_COLUMNS,
        *[("1", "A", day(31), 10, "low")] * 2,
        *[
            ("2", "A", day(1), 91, "critical"),
            ("3", "A", day(5), None, "High"),
            ("4", "A", date(2026, 4, 1), 7, None),
        ],
        *[("5", None, day(1), None, "high"), ("6", "A", None, 99, "high")],
    )
    accounts = rows("account_id segment", ("A", "Retail"))
    assert to_multiset(
        run(analytics.monthly_risk_trend, account_risk_scores=scores, accounts=accounts)
    ) == to_multiset(
        [
            (day(1), "Retail", 3, 1, 1, 50.5),
            (date(2026, 4, 1), "Retail", 1, 1, 0, 7.0),
            (day(1), None, 1, 0, 1, None),
        ]
    )


def test_unactioned_high_risk(run):
    cutoff = datetime(2026, 5, 12, tzinfo=UTC)
    scores = [
        (key, key, day(1), 80, "high")
        for key in ("on time", "too early", "undated", "calmed", "deleted")
    ]
    actions = rows(
        "account_id taken_at",
        ("on time", cutoff),
        ("too early", cutoff - TICK),
        ("undated", None),
    )
    actual = run(
        analytics.unactioned_high_risk,
        accounts=rows("account_id", "on time", "too early", "undated", "calmed"),
        account_risk_scores=rows(
            SCORE_COLUMNS, *scores, ("0", "calmed", day(2), 69, "medium")
        ),
        account_actions=actions,
        incidents=rows(
            "account_id status",
            ("undated", "new"),
            ("undated", "triaged"),
            (None, "new"),
        ),
    )
    assert to_multiset(actual) == to_multiset(
        [
            ("too early", "high", None, cutoff - TICK, 0),
            ("undated", "high", None, None, 1),
        ]
    )


CAMPAIGNS = rows(
    "campaign_id actor_id actor target_sector mitre_ttps severity status",
    (
        "C1",
        "T1",
        {"actor_name": "Newt", "is_active": True},
        "Energy",
        "a;b;",
        "high",
        "active",
    ),
    ("C2", "T1", None, "Energy", "", "medium", "active"),
    (
        "C3",
        "T2",
        {"actor_name": "Vole", "is_active": None},
        "Energy",
        None,
        "critical",
        "closed",
    ),
    ("C4", None, None, None, None, "critical", "active"),
)
INDICATORS = rows(
    "indicator_id indicator_value campaign_id is_active last_seen",
    *[
        ("I1", "x", "C1", True, day(1)),
        ("I2", "x", "C2", True, day(7)),
        ("I3", "y", "C1", None, None),
    ],
    *[
        ("I4", "x", "C3", False, None),
        ("I5", "y", "gone", True, day(2)),
        ("I6", None, None, True, None),
    ],
)


def test_sector_threat_measures(run):
    actual = run(
        analytics.sector_threat_measures, campaigns=CAMPAIGNS, indicators=INDICATORS
    )
    assert to_multiset(actual) == to_multiset(
        [("Energy", 3, 1, 1, 2.0, 2), (None, 1, 1, 0, None, 0)]
    )


def test_actor_footprint(run):
    assert to_multiset(
        run(analytics.actor_footprint, campaigns=CAMPAIGNS, indicators=INDICATORS)
    ) == to_multiset(
        [
            ("T1", "Newt", True, 2, 3, 2, 1, day(7)),
            ("T2", "Vole", None, 1, 1, 1, 1, None),
            (None, None, None, 1, 2, 1, None, day(2)),
        ]
    )


def test_relation_integrity(run):
    signals = rows("account_id", "A", "A", "a", "", None)
    actual = run(
        governance.relation_integrity,
        campaigns=CAMPAIGNS,
        indicators=INDICATORS,
        accounts=rows("account_id", "A"),
        risk_signals=signals,
    )
    empty_table_rows = [
        (name, 0, 0, 0, 0, 0)
        for name in ("account_risk_scores", "account_actions", "investigations")
    ]
    assert to_multiset(actual) == to_multiset(
        [
            ("campaigns", 4, 1, 1, 2, 1),
            ("indicators", 6, 1, 1, 4, 2),
            ("risk_signals", 5, 1, 2, 2, 2),
            *empty_table_rows,
        ]
    )


def test_indicator_investigation(run):
    sightings = [
        ("x", "A", "new"),
        ("x", "A", "new"),
        ("x", "B", "triaged"),
        ("x", "deleted", "new"),
    ]
    actual = run(
        tools.indicator_investigation,
        campaigns=CAMPAIGNS,
        indicators=INDICATORS,
        indicator_intel=rows(
            "indicator_id indicator_value payload_md5 family", ("I9", "u", "x", "Mozi")
        ),
        incidents=rows(
            "indicator_value account_id status",
            *sightings,
            ("z", None, "new"),
            ("y", "A", "triaged"),
        ),
        accounts=rows("account_id", "A", "B"),
        account_risk_scores=rows(
            SCORE_COLUMNS,
            ("1", "A", day(1), 70, "high"),
            ("2", "deleted", day(1), 99, "critical"),
        ),
        account_actions=rows("account_id", "B", "B", None),
    )
    assert to_multiset(actual) == to_multiset(
        [
            ("x", "ok", "Mozi", "C1", "Newt", 1, 3, 1, 70, 1),
            ("z", "no_results", None, None, None, None, 0, 0, None, 0),
        ]
    )


def plan(play):
    return json.dumps([{"action": "recommend_action", "args": {"play": play}}])


RULES = rows(
    "rule_id symptom_pattern action_plan status evidence_count",
    ("R1", "mfa_fatigue", plan("mfa_enforced"), "approved", 5),
    ("R2", "MFA fatigue, geo_velocity", plan("forced_password_reset"), "proposed", 5),
    ("R3", None, None, "proposed", None),
)
INCIDENTS = rows(
    "incident_id narrative scenario_label status",
    ("both", "mfa-fatigue, then geo velocity", "account_takeover", "new"),
    ("tied", "MFA fatigue", "benign", "new"),
    ("unlabelled", "geo_velocity", None, "new"),
    ("silent", None, "benign", "new"),
)
RECOMMENDATIONS = rows(
    "incident_id matched_rule_id recommended_play recommended_by",
    *[
        ("both", "R2", "forced_password_reset", "job"),
        ("tied", "R2", "forced_password_reset", "job"),
    ],
    *[("unlabelled", "R2", None, "job"), ("purged", "R2", "rate_limited", "job")],
    *[
        ("tied", None, "cleared_no_action", "triage-agent"),
        ("silent", "R1", "cleared_no_action", None),
    ],
)


def test_rule_backtest(run):
    actual = run(runbook.rule_backtest, runbook_rules=RULES, incidents=INCIDENTS)
    assert to_multiset(actual) == to_multiset(
        [("R2", "forced_password_reset", 3, 2, 1, 0.5), ("R3", None, 0, 0, 0, None)]
    )


def test_runbook_change_impact(run):
    actual = run(triage.runbook_change_impact, runbook_rules=RULES, incidents=INCIDENTS)
    assert to_multiset(actual) == to_multiset(
        [("R1", "R2", 1), ("R1", "R1", 1), ("NONE", "R2", 1), ("NONE", "NONE", 1)]
    )


def test_accuracy_by_rule(run):
    actual = run(
        triage.accuracy_by_rule,
        triage_recommendations=RECOMMENDATIONS,
        incidents=INCIDENTS,
    )
    assert to_multiset(actual) == to_multiset([("R2", 3, 1, 33.3)])


def test_play_confusion(run):
    assert to_multiset(
        run(
            triage.play_confusion,
            triage_recommendations=RECOMMENDATIONS,
            incidents=INCIDENTS,
        )
    ) == to_multiset(
        [
            ("account_takeover", "forced_password_reset", 1, True),
            ("benign", "forced_password_reset", 1, False),
            ("benign", "cleared_no_action", 2, True),
            (None, None, 1, False),
        ]
    )


def test_unlisted_symptoms(run):
    incidents = rows(
        "narrative account_id created_at status",
        (
            "DNS_tunnel and dns_tunnel, mfa_fatigue, /var/some_log, run_me.exe",
            "A",
            at(1),
            "uncovered",
        ),
        *[
            ("Saw dns_tunnel.", None, at(3), "uncovered"),
            (None, "A", at(4), "uncovered"),
        ],
        ("dns_tunnel", "B", at(9), "new"),
    )
    assert to_multiset(
        run(runbook.unlisted_symptoms, incidents=incidents)
    ) == to_multiset([("dns_tunnel", 2, 1, at(1), at(3))])


def test_symptom_play_associations(run):
    # 2 of 400 cases is exactly the minimum support, and 2 of 4 is exactly the minimum confidence.
    notes = ["mfa_fatigue mfa_enforced", "mfa_fatigue"] * 2 + [
        "data_staging manual_review"
    ]
    notes += ["geo_velocity rate_limited"] * 2 + ["geo_velocity"] * 3
    investigations = rows("detailed_notes", *notes, *[None] * (400 - len(notes)))
    actual = run(learning.symptom_play_associations, investigations=investigations)
    assert to_multiset(actual) == to_multiset(
        [("mfa_fatigue", "mfa_enforced", 2, 0.5, 100.0)]
    )


def feed_records(*records):
    return rows(
        "record_id kind body",
        *(
            (record_id, kind, json.dumps(body))
            for record_id, (kind, body) in enumerate(records)
        ),
    )


def test_feed_indicator_counts(run):
    records = feed_records(
        (
            "url",
            {
                "url": "a",
                "url_status": "online",
                "tags": ["mozi"],
                "date_added": "2026-03-02 23:59:59",
            },
        ),
        (
            "url",
            {
                "url": "b",
                "url_status": None,
                "tags": "Mozi",
                "date_added": "2026-02-30",
            },
        ),
        ("url", {"url": "b", "url_status": "online"}),
        (
            "payload",
            {
                "md5_hash": "m",
                "sha256_hash": "",
                "signature": "None",
                "firstseen": "2026-03-05",
            },
        ),
    )
    assert to_multiset(
        run(feed.feed_indicator_counts, feed_records=records)
    ) == to_multiset(
        [
            ("url", "Mozi", 2, 1, day(2), feed.PULL_DATE),
            ("md5", "Generic", 1, 1, day(5), day(5)),
        ]
    )


def test_feed_url_payloads(run):
    def make_url_detail(url, *payloads, status="ok"):
        return "url_detail", {"query_status": status, "url": url, "payloads": payloads}

    records = feed_records(
        make_url_detail("a", {"response_md5": "old"}),
        make_url_detail("a", {"response_md5": "new", "file_type": "elf"}, None),
        make_url_detail("a"),
        make_url_detail("a", {"response_md5": "refused"}, status="no_results"),
        make_url_detail(None, {"response_md5": "of nothing"}),
    )
    actual = run(feed.feed_url_payloads, feed_records=records)
    assert to_multiset(actual) == to_multiset(
        [("a", 1, "new", None, "elf", None), ("a", 2, None, None, None, None)]
    )


def test_table_row_counts(run):
    actual = to_multiset(
        run(
            foundation.table_row_counts,
            accounts=rows("account_id", None),
            indicators=INDICATORS * 2,
        )
    )
    expected = [
        ("risk", "accounts", 1, True),
        ("intel", "indicators", 12, True),
        ("intel", "incidents", 0, False),
    ]
    assert to_multiset(expected) <= actual and len(actual) == 10


def test_account_activity_profile(run):
    signals = [
        ("1", "b", at(1)),
        ("1", "b", at(1)),
        ("2", "a", None),
        ("3", None, at(2)),
        ("4", None, at(1)),
    ]
    actual = run(
        analytics.account_activity_profile,
        accounts=rows("account_id", "A", "idle"),
        risk_signals=rows(
            "account_id signal_id signal_type observed_at",
            *(("A", *signal) for signal in signals),
        ),
        account_risk_scores=rows(
            SCORE_COLUMNS,
            *[("1", "A", None, 140, None)] * 2,
            ("2", "A", None, None, None),
        ),
        investigations=rows(
            "related_account_id opened_at", ("A", at(3)), (None, at(4))
        ),
    )
    assert to_multiset(actual) == to_multiset(
        [
            ("A", None, 4, "a", at(2), 2, 140, 140, 0, None, 1, at(3)),
            ("idle", None, 0, None, None, 0, None, None, 0, None, 0, None),
        ]
    )


def test_narrative_indicator_sweep(run):
    incident_rows = (
        ("1", "x.,;\tx\x0by ... X .x x/y", "y"),
        ("2", "y", None),
        ("3", None, "x"),
    )
    incidents = rows("incident_id narrative indicator_value", *incident_rows)
    assert to_multiset(
        run(
            analytics.narrative_indicator_sweep,
            incidents=incidents,
            indicators=INDICATORS,
        )
    ) == to_multiset(
        [
            ("1", "x", None, "I1", None, "C1", 2, False),
            ("1", "y", None, "I3", None, "C1", 1, True),
            ("2", "y", None, "I3", None, "C1", 1, False),
        ]
    )


def test_alert_episodes(run):
    alerts = [
        ("b", "A", at(1), "new"),
        ("a", "A", at(1), "old"),
        ("c", "A", at(2), "new"),
        ("d", "A", at(3), "old"),
    ]
    alerts += [
        ("e", "A", at(4) + TICK, "new"),
        ("f", None, at(1), "new"),
        ("g", None, at(1), "old"),
    ]
    incidents = rows(
        "indicator_value incident_id account_id created_at status",
        *(("x", *alert) for alert in alerts),
    )
    assert to_multiset(
        run(analytics.alert_episodes, incidents=incidents)
    ) == to_multiset(
        [
            *(
                (incident_id, "a", position, 4, 2, at(1), at(3))
                for position, incident_id in enumerate("abcd", 1)
            ),
            ("e", "e", 1, 1, 1, at(4) + TICK, at(4) + TICK),
            ("f", "f", 1, 1, 1, at(1), at(1)),
            ("g", "g", 1, 1, 0, at(1), at(1)),
        ]
    )


def test_risk_band_periods(run):
    history = (
        ("10", 1, "critical"),
        ("9", 1, "low"),
        ("2", 5, "low"),
        ("3", 6, "high"),
        ("4", 7, None),
        ("5", 8, None),
    )
    scores = rows(
        SCORE_COLUMNS,
        *(
            (score_id, "A", day(day_of_month), None, band)
            for score_id, day_of_month, band in history
        ),
    )
    assert to_multiset(
        run(analytics.risk_band_periods, account_risk_scores=scores)
    ) == to_multiset(
        [
            ("A", day(1), day(6), "low", None, 2, False),
            ("A", day(6), day(7), "high", "low", 1, True),
            ("A", day(7), None, None, "high", 2, False),
        ]
    )


def test_tool_catalog_usage(run):
    recommendations = rows(
        "evidence recommended_by",
        (
            '{"blast_radius": [1], "whois": [], "blast_radius": [{}, {}], "enrich_indicator": "[]"}',
            "triage-agent",
        ),
        *[
            ('{"blast_radius": []}', None),
            ('{"blast_radius": [{}]', None),
            (None, None),
        ],
    )
    actual = to_multiset(
        run(tools.tool_catalog_usage, triage_recommendations=recommendations).drop(
            "description"
        )
    )
    expected = [
        ("blast_radius", True, "ind", 2, 1, 1, 2, 2),
        ("enrich_indicator", True, "ind", 0, 0, 0, 0, 0),
        ("whois", False, None, 1, 1, 1, 0, 0),
    ]
    assert to_multiset(expected) <= actual and len(actual) == 6
