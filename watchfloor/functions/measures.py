"""Shared business definitions that keep metrics consistent across reports."""

from watchfloor.functions.sql import map_lookup
from watchfloor.vocabulary import EXPECTED_PLAYS

# The inclusive upper bound of each risk band.
BAND_UPPER_BOUNDS = {"low": 39, "medium": 69, "high": 89, "critical": 100}


def clamped_score(score: str) -> str:
    """Clamp ``score`` to 0..100, preserving nulls."""
    return f"CASE WHEN {score} < 0 THEN 0 WHEN {score} > 100 THEN 100 ELSE {score} END"


def risk_band(score: str) -> str:
    """Return the risk band for a score already clamped to 0..100."""
    branches = " ".join(
        f"WHEN {score} <= {upper_bound} THEN '{band}'"
        for band, upper_bound in BAND_UPPER_BOUNDS.items()
    )
    return f"CASE {branches} END"


def is_severe(level: str) -> str:
    """Check whether a risk band or campaign severity is high or critical."""
    return f"{level} IN ('high', 'critical')"


def technique_count(techniques: str) -> str:
    """Count the entries in a ';'-separated technique list."""
    return f"array_size(split({techniques}, ';'))"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinities with null, since Spark sorts NaN and positive infinity above every finite value."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def expected_play(label: str) -> str:
    """Return the expected play for a scenario label, or null for an unknown label."""
    return map_lookup(label, EXPECTED_PLAYS)


def percent(numerator: str, denominator: str) -> str:
    """Compute a percentage of counts, rounded half up to one decimal in exact arithmetic; null for a zero denominator."""
    return f"if({denominator} > 0, ((2000 * {numerator} + {denominator}) DIV (2 * {denominator})) / 10D, NULL)"


# Filter predicates for the campaign table.
SEVERE_ACTIVE_CAMPAIGN = f"status = 'active' AND {is_severe('severity')}"
ACTIVE_ACTOR = "actor.is_active"
