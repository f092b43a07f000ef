"""Tenants share one catalog and are isolated by namespace prefix."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from watchfloor.functions.text import email_to_namespace_prefix
from watchfloor.operators.joins import lookup_join

# Each tenant's namespaces and their descriptions.
TIERS = {
    "intel": "Threat intelligence, investigations and incidents",
    "risk": "Accounts, their risk and what was done about it",
    "cs": "Views that are safe for customer support",
    "tools": "Investigation tools as table functions",
}


@dataclass(frozen=True)
class Tenant:
    prefix: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_]+", self.prefix):
            raise ValueError(
                f"a tenant prefix consists of letters, digits and underscores, unlike {self.prefix!r}"
            )

    @classmethod
    def of_user(
        cls, spark: SparkSession, email: str, override: str | None = None
    ) -> Tenant:
        """Create a tenant whose prefix is derived from the local part of ``email``, or is ``override`` if given."""
        return cls(
            override
            or spark.sql(
                f"SELECT {email_to_namespace_prefix(':email')}", args={"email": email}
            ).first()[0]
        )

    def namespace(self, tier: str) -> str:
        return f"`{self.prefix}_{tier}`"


def count_prefix_collisions(accounts: DataFrame) -> DataFrame:
    """Return the prefix derived from each account's email and the number of accounts sharing it."""
    prefixes = accounts.where("email IS NOT NULL").selectExpr(
        "account_id", f"{email_to_namespace_prefix('email')} AS prefix"
    )
    return lookup_join(
        prefixes,
        prefixes.groupBy("prefix").agg(expr("count(*) AS accounts_sharing")),
        ["prefix"],
    )
