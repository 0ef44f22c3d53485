"""Text matching and field extraction on string columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals_any_ci(c: Column | str, values: Iterable[str]) -> Column:
    """True when the text equals one of ``values`` ignoring case (no trimming; NULL is false)."""
    lowered = [v.lower() for v in values]
    return F.coalesce(F.lower(_col(c)).isin(lowered), F.lit(False))


def contains_ci(c: Column | str, term: str) -> Column:
    """True when the text contains ``term`` ignoring case; NULL text is false.

    Letters must match exactly apart from case (an accented letter never matches its
    plain form). ``contains`` is literal, so ``%`` and ``_`` in the term need no escaping.
    """
    return F.coalesce(F.lower(_col(c)).contains(F.lit(term.lower())), F.lit(False))


def contains_any_ci(c: Column | str, terms: Iterable[str]) -> Column:
    terms = list(terms)
    out = F.lit(False)
    for t in terms:
        out = out | contains_ci(c, t)
    return out


def contains_all_ci(c: Column | str, terms: Iterable[str]) -> Column:
    out = F.lit(True)
    for t in terms:
        out = out & contains_ci(c, t)
    return out & _col(c).isNotNull()


def contains_any_literal(c: Column | str, keywords: Iterable[str]) -> Column:
    """Case-sensitive literal containment of any keyword; NULL text is false."""
    out = F.lit(False)
    for k in keywords:
        out = out | F.coalesce(_col(c).contains(F.lit(k)), F.lit(False))
    return out


def _java_quote(text: str) -> str:
    """Quote ``text`` for a Java regular expression (\\Q...\\E)."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def rest_of_line(c: Column | str, label: str) -> Column:
    """The rest of the line after the first occurrence of ``label``; NULL when the label is absent.

    The line ends at ``\\n`` and a ``\\r`` right before it is not part of the field; a lone
    ``\\r`` inside the line is kept.
    """
    c = _col(c)
    pattern = _java_quote(label) + r"([^\n]*?)\r?(?:\n|\z)"
    return F.when(F.locate(label, c) > 0, F.regexp_extract(c, pattern, 1))


def first_match(c: Column | str, pattern: str) -> Column:
    """The first substring matching a Java regular expression, NULL when none does."""
    return F.regexp_substr(_col(c), F.lit(pattern))


def replace_literals(c: Column | str, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply literal replacements in order."""
    out = _col(c)
    for old, new in rules:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out
