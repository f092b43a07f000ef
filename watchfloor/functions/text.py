"""Text expressions: trimming, normalization, token matching and sequence ids."""

import string
from collections.abc import Iterable

from watchfloor.functions.sql import quoted


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing ASCII whitespace from ``text``; SQL's ``trim`` removes only the space character."""
    return f"btrim({text}, {quoted(string.whitespace)})"


def normalize_text(text: str) -> str:
    """Lowercase ``text`` and replace spaces and hyphens with underscores, so 'MFA fatigue' becomes ``mfa_fatigue``."""
    return f"replace(replace(lower({text}), ' ', '_'), '-', '_')"


def _token_match_exprs(text: str, tokens: Iterable[str]) -> str:
    return ", ".join(
        f"if(contains({text}, {token}), {token}, NULL)"
        for token in map(quoted, sorted(tokens))
    )


def find_tokens(text: str, tokens: Iterable[str]) -> str:
    """Return a sorted array of the ``tokens`` found in the column ``text``, or an empty array for null text."""
    return f"array_compact(array({_token_match_exprs(text, tokens)}))"


def signature(text: str, tokens: Iterable[str]) -> str:
    """Return the tokens matched by :func:`find_tokens` as a comma-separated string."""
    return f"concat_ws(',', {_token_match_exprs(text, tokens)})"


def normalize_pattern_tokens(pattern: str) -> str:
    """Split a comma-separated symptom pattern into normalized, deduplicated and sorted tokens."""
    tokens = f"transform(split(coalesce({pattern}, ''), ','), piece -> {normalize_text(trim_whitespace('piece'))})"
    return f"sort_array(array_except({tokens}, array('')))"


def email_to_namespace_prefix(email: str) -> str:
    """Convert the local part of an email address to a lowercase name of letters, digits and underscores."""
    return (
        f"lower(regexp_replace(substring_index({email}, '@', 1), '[^a-zA-Z0-9]', '_'))"
    )


def sequence_id(prefix: str, number: str, width: int) -> str:
    """Format a zero-padded id such as ``IOC-000042``. Numbers longer than ``width`` are not truncated."""
    digits = f"CAST({number} AS string)"
    return f"concat({quoted(prefix)}, lpad({digits}, greatest({width}, length({digits})), '0'))"


def extract_sequence_number(identifier: str, prefix: str) -> str:
    """Extract the number from an id made of ``prefix`` and digits, returning null for any other format."""
    return rf"try_cast(regexp_extract({identifier}, r'\A{prefix}([0-9]+)\z', 1) AS decimal(37, 0))"
