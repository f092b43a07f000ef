"""DuckDB SQL reference implementations of the foundation queries."""

from watchfloor.foundation.load import SOURCE_TIERS

TENANT_PREFIXES = """
SELECT *, count(*) OVER (PARTITION BY prefix) AS accounts_sharing
FROM (SELECT account_id, lower(regexp_replace(split_part(email, '@', 1), '[^A-Za-z0-9]', '_', 'g')) AS prefix
      FROM accounts WHERE email IS NOT NULL)"""

TABLE_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{tier}' AS tier, '{name}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM {name}"
    for name, tier in SOURCE_TIERS.items()
    if name != "threat_actors"
)
