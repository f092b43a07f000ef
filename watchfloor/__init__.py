"""Threat intelligence, account risk and incident triage as PySpark jobs."""

from watchfloor.governance.memberships import signed_in
from watchfloor.governance.policy import GUEST, SERVICE, Caller, Policy
from watchfloor.session import build_session
from watchfloor.sources.warehouse import Warehouse

__all__ = [
    "GUEST",
    "SERVICE",
    "Caller",
    "Policy",
    "Warehouse",
    "build_session",
    "signed_in",
]
