"""Text cleaning expressions.

Two cleaning styles exist side by side in the warehouse: the load style
strips whitespace of any kind and title-cases labels (here); the staging style
trims plain spaces only and keeps case (Spark SQL ``trim`` in the view files).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace when stripping labels: the Unicode
# White_Space set plus the ASCII information separators U+001C..U+001F,
# which is what Python's str.strip() removes.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# The same characters as one string, for Spark's btrim (no regular expression).
WHITESPACE_CHARS = "".join(
    chr(c)
    for c in (
        *range(0x09, 0x0E),
        *range(0x1C, 0x21),
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

# A label splits into runs of letters and runs of anything else.
_RUN_PATTERN = r"(\p{L}+|[^\p{L}]+)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs, no-break spaces...)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))




def title_case(c: str | Column) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    Unicode aware, so ' new-tarwick' -> ' New-Tarwick' and 'ÉBRENE' -> 'Ébrene'.
    Non-letter runs (digits, hyphens, apostrophes, spaces) are kept as they are.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_RUN_PATTERN), 1)
    return F.array_join(F.transform(runs, lambda t: F.initcap(t)), "")


def strip_title(c: str | Column) -> Column:
    """Strip whitespace of any kind, then title-case."""
    return title_case(strip_ws(c))
