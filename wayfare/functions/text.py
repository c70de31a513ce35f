"""Text expressions: name normalising, collation keys and white-space cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comparison that ignores case and accents (Unicode root collation, primary
# strength); blanks, tabs and carriage returns still count.
CI_AI = "UNICODE_CI_AI"
# Comparison that ignores case only.
CI = "UNICODE_CI"

# White space that cleaning removes: space, tab, carriage return, line feed.
WHITE_SPACE = "[ \\t\\r\\n]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collated(c: Column | str) -> Column:
    """``c`` under the case- and accent-blind collation, for keys and sorts."""
    return F.collate(_col(c), CI_AI)


def collated_latin(c: Column | str) -> Column:
    """``c`` as older single-byte tables compare it: case and trailing blanks don't count, accents do."""
    return F.collate(F.rtrim(_col(c)), CI)


def normalize_name(c: Column | str) -> Column:
    """Upper-case, then strip leading and trailing spaces (U+0020) only.

    Tabs, carriage returns and inner blanks stay. NULL stays NULL.
    """
    return F.trim(F.upper(_col(c)))


def normalized_key(c: Column | str) -> Column:
    """Collated key of the normalised name, for name lookups."""
    return collated(normalize_name(c))


def clean_white_space(c: Column | str) -> Column:
    """Trim white space at both ends and fold each inner run into one space."""
    return F.trim(F.regexp_replace(_col(c), WHITE_SPACE, " "))


def char_length_rtrim(c: Column | str) -> Column:
    """Code points after removing trailing spaces (U+0020) only."""
    return F.char_length(F.rtrim(_col(c)))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, surname, as stored; NULL if either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))
