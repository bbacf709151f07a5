"""Strict casts that report failures as data.

Spark's own casts are lenient in ways record pipelines must not be: they trim
spaces from numbers, accept ``"yes"`` as a boolean and bare dates as instants.
Each function here guards the text with an exact grammar first and returns a
``Checked`` value whose error column names the offending text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsmith.errors import Checked

# Numeric text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  No spaces, commas or other symbols.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# ISO-8601 instant: date, 'T', hh:mm:ss, optional fraction, then 'Z' or +-hh:mm.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Working decimal type: wide enough for exact sums of money-like values.
WORK_DECIMAL = "decimal(38,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _checked(raw: Column, value: Column, message: str) -> Checked:
    error = F.when(raw.isNotNull() & value.isNull(), F.concat(F.lit(message + ": "), raw.cast("string")))
    return Checked(value, error)


# Numeric text whose digits are all zero, whatever its exponent.
ZERO_TEXT = r"^[+-]?(0+(\.0*)?|\.0+)([eE][+-]?[0-9]+)?\z"


def numeric_text(c) -> Checked:
    """Numeric text as it is, whatever its size; other text is an error. Numbers become text first."""
    c = _col(c)
    text = c.cast("string")
    return _checked(c, F.when(text.rlike(NUMERIC_TEXT), text), "not a number")


def _is_whole(text: Column) -> Column:
    """Whether numeric text has no fraction, told from its digits, so that no fraction is too small to count."""
    before, behind = (F.regexp_extract(text, r"^[+-]?([0-9]*)\.?([0-9]*)", i) for i in (1, 2))
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)\z", 1).try_cast("int"), F.lit(0))
    digits = F.concat(before, behind)
    zeros = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    return (zeros == F.length(digits)) | (F.length(behind) - exponent <= zeros)


def to_decimal(c, decimal_type: str = WORK_DECIMAL) -> Checked:
    """Numeric text (or a number) to a decimal; other text is an error.

    A value beyond the decimal type's range is an error too; zero is zero
    whatever its exponent (Spark's cast alone rejects ``0E40``).
    """
    c = _col(c)
    text = c.cast("string")
    value = F.when(
        text.rlike(NUMERIC_TEXT),
        F.coalesce(text.try_cast(decimal_type), F.when(text.rlike(ZERO_TEXT), F.lit(0).cast(decimal_type))),
    )
    return _checked(c, value, "not a number")


def to_rounded(c, places: int, decimal_type: str) -> Checked:
    """A number rounded half-up to ``places``; one that ``decimal_type`` cannot hold is an error."""
    c = _col(c)
    exact = to_decimal(c)
    value = F.round(exact.value, places).try_cast(decimal_type)
    return Checked(value, F.coalesce(exact.error, _checked(c, value, "number out of range").error))


def to_double(c) -> Checked:
    """Numeric text (or a number) to a double; other text, or a value beyond double range, is an error."""
    c = _col(c)
    d = c.cast("string").try_cast("double")
    finite = (d != F.lit(float("inf"))) & (d != F.lit(float("-inf")))
    value = F.when(c.cast("string").rlike(NUMERIC_TEXT) & finite, d)
    return _checked(c, value, "not a number")


def to_long(c) -> Checked:
    """Numeric text to a whole 64-bit number.

    ``"12.00"`` and ``"1e3"`` are whole; a non-zero fraction or a value beyond
    64 bits is an error.
    """
    c = _col(c)
    text = numeric_text(c).value
    other = F.when(_is_whole(text), F.coalesce(text.try_cast("decimal(38,0)"), F.when(text.rlike(ZERO_TEXT), F.lit(0).cast("decimal(38,0)"))))
    value = F.coalesce(F.when(text.rlike(r"^[+-]?[0-9]{1,18}\z"), text.try_cast("bigint")), other.try_cast("bigint"))
    return _checked(c, value, "not a whole number")


def to_boolean(c) -> Checked:
    """``true`` / ``false`` in any case; any other text is an error."""
    c = _col(c)
    low = F.lower(c.cast("string"))
    value = F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return _checked(c, value, "not a boolean")


def to_timestamp(c) -> Checked:
    """An ISO-8601 instant with 'Z' or an offset, in UTC, cut to milliseconds.

    Bare dates, other layouts and impossible calendar dates are errors. A timestamp is an instant already; one without a time zone is read as UTC.
    """
    c = _col(c)
    text, kind = c.cast("string"), F.typeof(c)
    parsed = F.when(kind == "timestamp_ntz", F.concat(F.translate(text, " ", "T"), F.lit("Z"))).otherwise(text).try_cast("timestamp")
    value = F.when(kind == "timestamp", c.try_cast("timestamp")).when((kind == "timestamp_ntz") | text.rlike(ISO_INSTANT), parsed)
    value = F.date_trunc("millisecond", value)
    return _checked(c, value, "not an ISO-8601 instant")


def to_text(df, column: str) -> Column:
    """Any column as text: text as is, other scalars as Spark writes them, nested values as JSON."""
    from pyspark.sql.types import ArrayType, MapType, StringType, StructType, VariantType

    kind = df.schema[column].dataType
    c = F.col(column)
    if isinstance(kind, StringType):
        return c
    if isinstance(kind, (StructType, ArrayType, MapType, VariantType)):
        return F.to_json(c, {"ignoreNullFields": "false"}) if not isinstance(kind, VariantType) else F.to_json(c)
    return c.cast("string")
