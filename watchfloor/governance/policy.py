"""Caller identities and the access policy for sensitive values."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import Protocol


class Identity(Protocol):
    """The principal used to authorize table reads and recorded by jobs."""

    @property
    def name(self) -> str: ...

    @property
    def privileged(self) -> bool: ...


@dataclass(frozen=True)
class Caller:
    """An identity with fixed privilege. End users get their identity from :func:`~.memberships.signed_in`."""

    name: str
    privileged: bool = False


# Identities for scheduled jobs and anonymous callers, respectively.
SERVICE = Caller("watchfloor", privileged=True)
GUEST = Caller("guest")


@dataclass(frozen=True)
class Policy:
    """Grants unmasked access to members of ``privileged_group`` and the comma-separated ``extra_users``.

    ``memberships`` maps the initial members to their groups. It is ignored once a warehouse has stored memberships.
    """

    privileged_group: str
    extra_users: str = ""
    memberships: Mapping[str, Collection[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.privileged_group.strip():
            raise ValueError(
                "a privileged group is required: without one nobody could read the masked columns"
            )
        if any(isinstance(groups, str) for groups in self.memberships.values()):
            raise ValueError(
                "memberships map each user to a list of groups, not to a single name"
            )

    def extras(self) -> list[str]:
        return sorted({entry.strip() for entry in self.extra_users.split(",")} - {""})

    def privileged_users(self) -> list[str]:
        members = {
            user
            for user, groups in self.memberships.items()
            if self.privileged_group.strip() in groups
        }
        return sorted(members.union(self.extras()) - {""})

    def caller(self, name: str) -> Caller:
        """Resolve a caller from the policy alone, for a directory of tables that has no warehouse."""
        return Caller(name, name in self.privileged_users())
