"""Article text: assembly, blank detection and whole-word company matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space property, as a regex character-class body:
# U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000. Spelled with \x{...} so Java and RE2 agree.
WHITE_SPACE_CLASS = (
    r"\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
VISIBLE_CHAR = f"[^{WHITE_SPACE_CLASS}]"
EDGE_SPACE = f"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$"


def combine_text(title: Column | str = "title", description: Column | str = "description",
                 snippet: Column | str = "snippet") -> Column:
    """Title, description and snippet joined by single spaces.

    Null and empty parts are skipped; a part of only white space is kept as
    it is. With every part skipped the result is the empty string.
    """
    parts = [F.col(p) if isinstance(p, str) else p for p in (title, description, snippet)]
    return F.concat_ws(" ", *[F.nullif(p, F.lit("")) for p in parts])


def has_visible_text(text: Column) -> Column:
    """True when the text has a character outside Unicode white space."""
    return F.coalesce(text.rlike(VISIBLE_CHAR), F.lit(False))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, EDGE_SPACE, "")


AFTER_BREAK, BEFORE_BREAK = "\u0001", "\u0002"


def with_breaks(text: Column) -> Column:
    """Lower-case text with every word break marked.

    One sign stands wherever no letter or digit comes before, another wherever none
    follows, at both ends of the text too. So a marked term occurs in a marked text
    exactly where the term stands in the text and touches no letter or digit outside.
    The pattern is a constant, whatever the terms.
    """
    plain = F.translate(F.lower(text), AFTER_BREAK + BEFORE_BREAK, "  ")
    marked = F.regexp_replace(plain, r"([^\p{L}\p{N}])", f"{BEFORE_BREAK}$1{AFTER_BREAK}")
    return F.concat(F.lit(AFTER_BREAK), marked, F.lit(BEFORE_BREAK))


def mentions_term(text: Column, term: Column) -> Column:
    """Case-insensitive whole-word occurrence of ``term`` in ``text``.

    A match may not touch a letter or digit on either side. Every sign of the
    term counts as itself. An empty term occurs nowhere.
    """
    return F.when(F.length(term) > 0, F.contains(with_breaks(text), with_breaks(term))).otherwise(F.lit(False))
