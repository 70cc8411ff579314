"""Tokenising of search text, as Column expressions and for request parameters."""

from __future__ import annotations

import regex

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search tokens: maximal runs of letters, digits and @ . - _ : /
TOKEN_CHARS = r"\p{L}\p{N}@.\-_:/"
# Words: maximal runs of letters and digits.
WORD_CHARS = r"\p{L}\p{N}"


def query_tokens(q: str) -> list[str]:
    """Distinct (ignoring case) lower-cased search tokens of a request text."""
    seen: list[str] = []
    for tok in regex.findall(f"[{TOKEN_CHARS}]+", q or ""):
        low = tok.lower()
        if low not in seen:
            seen.append(low)
    return seen


def query_words(q: str) -> list[str]:
    """Distinct lower-cased words of a request text."""
    out: list[str] = []
    for w in regex.findall(f"[{WORD_CHARS}]+", q or ""):
        low = w.lower()
        if low not in out:
            out.append(low)
    return out


def words(c: Column) -> Column:
    """Lower-cased words of a text column as an array (empty pieces removed)."""
    return F.filter(F.split(F.lower(c), f"[^{WORD_CHARS}]+"), lambda x: F.length(x) > 0)


def contains_ci(c: Column, token: str) -> Column:
    """Case-insensitive literal substring test; null text never matches."""
    return F.coalesce(F.instr(F.lower(c), F.lit(token.lower())) > 0, F.lit(False))
