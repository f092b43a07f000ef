"""Generate edge-case tables from clean ones. All corrupted text here is synthetic test data."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns, in addition to each table's first column.
REQUIRED_COLUMNS = {
    "feed_records": ("kind", "pulled_at"),
    "indicators": (),
    "indicator_intel": ("feed_type", "indicator_value"),
    "campaigns": (),
    "accounts": (),
    "risk_signals": (),
    "account_risk_scores": (),
    "account_actions": (),
    "investigations": (),
    "incidents": ("created_at", "status"),
    "runbook_rules": ("created_at", "status"),
    "triage_recommendations": ("incident_id",),
    "conversations": (),
}
TABLES_WITH_DUPLICATES = (
    "risk_signals",
    "account_risk_scores",
    "account_actions",
    "conversations",
)

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded\t",
    'a "quote", a comma',
    "two\nlines\r\nor\rthree",
    "back\\slash\\",
    "#1 o'clock",
    "Ünï 😀 ｚ",
]
EDGE_CASE_NUMBERS = [float("nan"), float("inf"), float("-inf"), 0.8, -3.5]

EDGE_CASE_FEED_BODIES = [
    ("url", '{"url": "http://a.example/x", "host": "a.example"} trailing'),
    ("url", "{'url': 'http://single.example/'}"),
    ("url", '[{"url": "http://listed.example/"}]'),
    ("url", '{"url": "http://one.example/"}{"url": "http://two.example/"}'),
    (
        "url",
        ' {"id": 7, "url": "http://typed.example/", "host": "010.001.000.255", "larted": true, "tags": 5}\n',
    ),
    (
        "url",
        '{"url": "http://tags.example/", "host": "1.2.3.256", "tags": [null, "", "MIRAI", "mozi", "MIRAI"]}',
    ),
    (
        "url",
        '{"url": "http://lone.example/", "host": "1.2.3.4\\n", "tags": "[\\"Mozi\\"]", "date_added": "2026-02-30"}',
    ),
    ("url", '{"url": "", "host": "only-host.example", "date_added": " 2026-03-04T05"}'),
    ("url", "{}"),
    ("url", "null"),
    ("URL", '{"url": "http://kind.example/"}'),
    ("notice", "\t\n"),
    ("notice", "{"),
    (
        "payload",
        '{"md5_hash": "m1", "sha256_hash": "", "file_size": 12, "signature": " NONE "}',
    ),
    (
        "payload",
        '{"md5_hash": "m2", "sha256_hash": "m2", "file_size": "1234567890123456789", "signature": " Odd\\t"}',
    ),
    (
        "url_detail",
        '{"query_status": "ok", "url": "http://tags.example/", "payloads": "none"}',
    ),
    (
        "url_detail",
        '{"query_status": "OK", "url": "http://tags.example/", "payloads": [{"response_md5": "m9"}]}',
    ),
    (
        "url_detail",
        '{"query_status": "ok", "url": "http://tags.example/", "payloads": [null, 3, {"response_md5": "m1"}, '
        '{"response_md5": "m3", "response_sha256": "s3", "signature": "First"}, {"response_md5": "m3"}]}',
    ),
]

EDGE_CASE_PLANS = [
    '[{"action": "blast_radius", "args": {"indicator": "$incident.indicator_value"}}] and more',
    '["{\\"action\\": \\"blast_radius\\"}", null, 7, [], {}]',
    '[{"action": 5, "when": 5}, {"action": "get_account_risk", "args": "{}", "when": ""}]',
    *(
        f'[{{"action": "pivot_indicator", "args": {args_json}}}]'
        for args_json in ("null", "false", "0", '""', "[]", '"0"', "true")
    ),
    '[{"action": "get_account_actions", "args": {"account_id": "$incident.account_id", "indicator": 1, "a-b": 1.5, '
    '"a": {"z": [1, null], "b": true}, "n": null, "s": "null", "q": "it\'s \\"$\\" é", "r": "$incident.narrative"}}, '
    '{"action": "enrich_indicator"}, {"action": "recommend_action", "args": {"play": "", "rationale": "unused"}}]',
    '[{"action": "recommend_action", "args": {"play": "rate_limited", "rationale": "$incident.id"}, "when": "a\\nb"}]',
]

EDGE_CASE_EVIDENCE = [
    "{}",
    '{"get_account_risk": []} trailing',
    '{"get_account_risk": null}',
    '{"get_account_risk": [null]}',
    '{"get_account_risk": [{"email": "a@b.example"}, "text"], "note": "[1]", "n": 3}',
    '{"x": [{}], "y": [{"\\u0065mail": ["a@b.example"], "risk_score": {"v": 9}, "customer_name": null}]}',
    json.dumps(
        {
            'odd "tool"': [
                {
                    "tags": ";a;;b;",
                    "sibling_indicators": ["x;y", "", None, 4],
                    "text": "[1]",
                    "empty": [],
                    "blank": "",
                },
                {
                    "tags": {"z": "a;b", "b": 1},
                    "float": 1.0,
                    "nested": {"email": "kept"},
                    "note": '"email": "kept"',
                },
            ]
        }
    ),
]


def write_edge_case_tables(source_dir, output_dir, seed=0):
    """Copy the tables, injecting malformed rows, nulls, edge-case strings, timestamp ties, hot keys and duplicates."""
    rng = random.Random(seed)
    for name, required_columns in REQUIRED_COLUMNS.items():
        source_table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        rows = source_table.to_pylist()
        if name in TABLES_WITH_DUPLICATES:
            # Redelivered rows must be exact duplicates, so deduplicate here and regenerate them after corruption.
            rows = list({tuple(row.values()): row for row in rows}.values())
        for row in rows:
            _corrupt_row(row, source_table.schema, required_columns, rng)
        rows += _extra_rows(name, rows[0])
        if name in TABLES_WITH_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            Path(output_dir) / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_tables(source_dir, output_dir):
    for name in REQUIRED_COLUMNS:
        pq.write_table(
            pq.read_schema(Path(source_dir) / f"{name}.parquet").empty_table(),
            Path(output_dir) / f"{name}.parquet",
        )
    return str(output_dir)


def _corrupt_row(row, schema, required_columns, rng):
    hot_keys = {
        "account_id": "ACC-001024",
        "indicator_value": "hot.example",
        "campaign_id": "CMP-0002",
    }
    for field in list(schema)[1:]:
        name, random_value = field.name, rng.random()
        if random_value < 0.04 and name not in required_columns:
            row[name] = None
        elif random_value < 0.08 and pa.types.is_string(field.type):
            row[name] = rng.choice(EDGE_CASE_STRINGS)
        elif random_value < 0.12 and pa.types.is_floating(field.type):
            row[name] = rng.choice(EDGE_CASE_NUMBERS)
        elif random_value < 0.4 and name in hot_keys:
            row[name] = hot_keys[name]
        elif random_value < 0.4 and pa.types.is_timestamp(field.type) and row[name]:
            midnight = row[name].replace(hour=0, minute=0, second=0, microsecond=0)
            row[name] = midnight + timedelta(microseconds=rng.choice([-1, 0, 0, 1]))


def _extra_rows(table_name, template_row):
    if table_name == "feed_records":
        overrides = [
            {"record_id": 10**6 + n, "kind": kind, "body": body}
            for n, (kind, body) in enumerate(EDGE_CASE_FEED_BODIES)
        ]
    elif table_name == "runbook_rules":
        overrides = [
            {
                "rule_id": f"RB-x{n}",
                "status": "approved",
                "symptom_pattern": f"Odd-Plan {n}.,\t,",
                "action_plan": plan,
            }
            for n, plan in enumerate(EDGE_CASE_PLANS)
        ]
    elif table_name == "incidents":
        overrides = [
            {"incident_id": f"INC-x{n}", "status": "new", "narrative": f"ODD PLAN-{n}."}
            for n in range(len(EDGE_CASE_PLANS))
        ]
    elif table_name == "triage_recommendations":
        overrides = [
            {
                "recommendation_id": f"REC-x{n}",
                "incident_id": f"INC-y{n}",
                "evidence": evidence,
            }
            for n, evidence in enumerate(EDGE_CASE_EVIDENCE)
        ]
    elif table_name == "indicators":
        overrides = [
            {"indicator_id": value}
            for value in (
                "IOC-999990",
                "IOC-",
                "IOC-99999999x",
                "ioc-88888888",
                "IOC-77777777\n",
            )
        ]
    else:
        overrides = []
    return [{**template_row, **override} for override in overrides]
