"""Record arithmetic: exact decimals, numeric text coerced, null propagated.

Operands may be Columns or ``Checked`` values; numeric text is read with the
strict grammar (anything else is an error). Results have ten places, rounded half-up. A result beyond
``decimal(38,10)`` is an error value, and a zero divisor gives null; neither stops a job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsmith.errors import Checked
from rowsmith.functions import casts

RESULT = "decimal(38,10)"
#: Types for two operands, the exact ones first; each is used where both operands fit. The scale of a quotient follows from them.
_SMALL, _MIDDLE, _LARGE = "decimal(28,18)", "decimal(28,10)", "decimal(38,6)"


def number(c) -> Checked:
    """An operand as numeric text: text through the strict grammar, numbers as Spark writes them."""
    if isinstance(c, Checked):
        return Checked(casts.numeric_text(c.value).value, c.error)
    return casts.numeric_text(c)


def _combine(a, b, *ways: tuple[str, Callable[[Column, Column], Column]], undefined: Callable[[Column, Column], Column] | None = None) -> Checked:
    a, b = number(a), number(b)
    value = F.coalesce(*(function(a.value.try_cast(kind), b.value.try_cast(kind)).try_cast(RESULT) for kind, function in ways))
    missing = a.value.isNotNull() & b.value.isNotNull() & value.isNull()
    if undefined is not None:
        missing &= ~undefined(a.value, b.value)
    beyond = F.when(missing, F.concat_ws(" ", F.lit("number out of range for"), a.value, F.lit("and"), b.value))
    return Checked(value, F.coalesce(a.error, b.error, beyond))


def add(a, b) -> Checked:
    """a + b."""
    return _combine(a, b, ("decimal(37,10)", F.try_add))


def subtract(a, b) -> Checked:
    """a - b."""
    return _combine(a, b, ("decimal(37,10)", F.try_subtract))


def multiply(a, b) -> Checked:
    """a * b; operands from 10^18 on keep six places.

    Spark cuts the scale of one wide product to 6 places, so whole and
    fractional parts are multiplied one by one, each within 38 digits.
    """

    def product(x: Column, y: Column) -> Column:
        (xi, xf), (yi, yf) = ((F.round(v - v % 1).cast("decimal(18,0)"), (v % 1).cast("decimal(10,10)")) for v in (x, y))
        parts = (xi * yf + xf * yi) + F.round(xf * yf, 10)
        return F.try_add((xi * yi).try_cast("decimal(37,10)"), parts.try_cast("decimal(37,10)"))

    return _combine(a, b, (_MIDDLE, product), (_LARGE, F.try_multiply))


def divide(a, b, places: int = 10) -> Checked:
    """Quotient rounded half-up to ``places``, up to ten; six where an operand is from 10^18 on."""

    def quotient(x: Column, y: Column) -> Column:
        return F.round(F.try_divide(x, y), places)

    return _combine(a, b, (_SMALL, quotient), (_MIDDLE, quotient), (_LARGE, quotient), undefined=lambda _, y: y.rlike(casts.ZERO_TEXT))


def negate(a) -> Checked:
    """-a."""
    return subtract(F.lit("0"), a)
