"""Shared helpers for the ``duckdb_sql`` modules.

Each package's ``duckdb_sql`` module provides DuckDB reference implementations of its queries, over views named
after the tables. The SQL is deliberately naive, using range joins, correlated subqueries and global windows,
and is only meant for small datasets. The tests compare the Spark jobs' results against it.
"""

from collections.abc import Iterable

from watchfloor.vocabulary import EXPECTED_PLAYS

LATEST_SCORES = """(
    SELECT * FROM account_risk_scores WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY score_date DESC NULLS LAST, score_id DESC) = 1)"""

EXPECTED_PLAYS_SQL = (
    "(SELECT * FROM (VALUES {}) AS plays(scenario_label, right_play))".format(
        ", ".join(f"('{label}', '{play}')" for label, play in EXPECTED_PLAYS.items())
    )
)


def words(values: Iterable[str]) -> str:
    """Format ``values`` as a DuckDB list literal of strings."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def trim(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def normalize(text: str) -> str:
    return f"translate(lower({text}), ' -', '__')"


def try_parse_json(text: str, json_type: str) -> str:
    """Parse ``text`` as JSON, returning null unless it is valid and matches ``json_type`` ('OBJECT' or 'ARRAY')."""
    return f"(CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = '{json_type}' THEN json({text}) END END)"


def padded(number: str, width: int) -> str:
    return f"printf('%0{width}d', {number})"


def rounded_percent(numerator: str, denominator: str) -> str:
    return f"floor(1000 * {numerator} / nullif({denominator}, 0) + 0.5) / 10"
