"""Converting typed text to numbers, dates and timestamps.

Every conversion returns NULL for input that does not convert; callers pair
it with :func:`failed` to flag non-NULL input that came out NULL.
"""

from __future__ import annotations

import decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ``\z`` is the very end of the text; ``$`` would also match before a final line break.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DATE_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fit_decimal(value: Column, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` places; NULL when it overflows.

    ``value`` must already be a decimal.
    """
    rounded = F.round(value, scale)
    # A narrow literal: comparing two 38-digit decimals would drop the scale.
    limit = F.lit(decimal.Decimal(10 ** (precision - scale)))
    return F.when(F.abs(rounded) < limit, rounded.cast(T.DecimalType(precision, scale)))


def decimal_from_text(c: Column | str, precision: int, scale: int) -> Column:
    """Parse a plain decimal numeral (sign, digits, optional point and digits)."""
    text = _col(c)
    # Only the first place after the last one kept decides how to round.
    decisive = F.regexp_replace(text, rf"(\.[0-9]{{{scale + 1}}})[0-9]+", "$1")
    wide = F.when(text.rlike(DECIMAL_TEXT), decisive.try_cast(T.DecimalType(38, scale + 1)))
    return fit_decimal(wide, precision, scale)


def integer_from_text(c: Column | str, dtype: T.DataType = T.LongType()) -> Column:
    """Parse an integer numeral into ``dtype``; NULL when it does not fit."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))


def date_from_text(c: Column | str) -> Column:
    """Parse a real calendar date written yyyy-MM-dd."""
    text = _col(c)
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def timestamp_from_text(c: Column | str) -> Column:
    """Parse yyyy-MM-dd HH:mm with optional :ss into a timestamp without zone."""
    text = _col(c)
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast(T.TimestampNTZType()))


def boolean_from_text(c: Column | str) -> Column:
    """``true`` or ``false`` in any case."""
    text = F.lower(_col(c))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def failed(source: Column | str, converted: Column) -> Column:
    """True when a non-NULL input did not convert."""
    return _col(source).isNotNull() & converted.isNull()
