"""Tokenising text with JVM-side regular expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates tokens: U+0009-U+000D, U+001C-U+0020, U+0085 and
# every Unicode space, line or paragraph separator (category Z).
WHITESPACE_CLASS = r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}"
TOKEN_PATTERN = f"[^{WHITESPACE_CLASS}]+"

# Leading or trailing runs of ASCII punctuation: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
EDGE_PUNCTUATION = r"^\p{Punct}+|\p{Punct}+$"


def tokens(text: Column) -> Column:
    """Array of maximal non-white-space runs."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def normalize_word(token: Column) -> Column:
    """Strip edge ASCII punctuation (inner and non-ASCII punctuation stay),
    then lower-case.  An all-punctuation token becomes the empty word."""
    return F.lower(F.regexp_replace(token, EDGE_PUNCTUATION, ""))
