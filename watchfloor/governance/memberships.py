"""Group memberships stored in a table, so that grants and revocations take effect on the next query."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from watchfloor.functions.sql import create_literal_df, sql_string_list, quoted
from watchfloor.governance.policy import Caller, Policy
from watchfloor.sources.warehouse import Warehouse

MembershipPairs = Iterable[tuple[str, str]]


@dataclass(frozen=True)
class Member:
    """A user whose privilege is resolved from the warehouse's memberships each time a read or job checks it."""

    name: str
    warehouse: Warehouse
    policy: Policy

    @property
    def privileged(self) -> bool:
        return resolve_caller(self.warehouse, self.policy, self.name).privileged


def signed_in(warehouse: Warehouse, policy: Policy, user: str) -> Warehouse:
    """Return the warehouse scoped to ``user``. Later grants and revocations take effect on the next read or job."""
    seed_memberships(warehouse, policy)
    return warehouse.as_caller(Member(user, warehouse, policy))


def update_memberships(
    warehouse: Warehouse, joining: MembershipPairs = (), leaving: MembershipPairs = ()
) -> None:
    """Add and remove ``(user, group)`` rows in a single write. Requires a privileged caller."""
    if not warehouse.caller.privileged:
        raise PermissionError(
            f"{warehouse.caller.name} is not privileged and may not change memberships"
        )
    retained_df = warehouse["memberships"].join(
        _create_memberships_df(warehouse.spark, leaving), ["user", "group"], "left_anti"
    )
    warehouse.replace(
        "memberships",
        retained_df.unionByName(_create_memberships_df(warehouse.spark, joining)),
    )


def seed_memberships(warehouse: Warehouse, policy: Policy) -> None:
    """Write the policy's initial memberships, unless a memberships table already exists, even an empty one."""
    if policy.memberships and warehouse.root and "memberships" not in warehouse:
        pairs = (
            (user, group)
            for user, groups in policy.memberships.items()
            for group in groups
        )
        warehouse.replace("memberships", _create_memberships_df(warehouse.spark, pairs))


def own_access(policy: Policy, memberships_table: str) -> str:
    """Build a single-row query for whether the current user is ``privileged``, as an extra user or a group member."""
    in_group = f"`user` = current_user() AND `group` = {quoted(policy.privileged_group.strip())}"
    is_extra_user = (
        f"current_user() IN ({sql_string_list(policy.extras())})"
        if policy.extras()
        else "false"
    )
    return f"SELECT {is_extra_user} OR count(*) > 0 AS privileged FROM {memberships_table} WHERE {in_group}"


def get_privileged_users(warehouse: Warehouse, policy: Policy) -> DataFrame:
    """Return the extra users and privileged group members, falling back to the initial members if no table exists."""
    members_df = (
        warehouse["memberships"]
        .where(f"`group` = {quoted(policy.privileged_group.strip())}")
        .select("user")
    )
    policy_users = (
        policy.extras() if "memberships" in warehouse else policy.privileged_users()
    )
    return members_df.union(
        create_literal_df(
            warehouse.spark, [{"user": user} for user in policy_users], "`user` string"
        )
    ).distinct()


def resolve_caller(warehouse: Warehouse, policy: Policy, user: str) -> Caller:
    return Caller(
        user,
        not get_privileged_users(warehouse, policy)
        .where(f"`user` = {quoted(user)}")
        .isEmpty(),
    )


@contextmanager
def acting_as(spark: SparkSession, user: str) -> Iterator[None]:
    """Set ``current_user()`` to ``user`` for queries that this thread runs inside the block.

    Intended for a gateway that has already authenticated the user and serves multiple users from one session.
    """
    user_context = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.CurrentUserContext"
    ).CURRENT_USER()
    previous_user = user_context.get()
    user_context.set(user)
    try:
        yield
    finally:
        user_context.set(previous_user)


def _create_memberships_df(spark: SparkSession, pairs: MembershipPairs) -> DataFrame:
    records = [{"user": user, "group": group} for user, group in pairs]
    return create_literal_df(spark, records, "`user` string, `group` string")
