"""Exact sums and means of numbers of any size a decimal can hold.

A decimal column has one scale for all rows, so a type that keeps 18 places overflows at 10^20, and Spark then stops the job.
Here a number is a struct of its ``whole`` part and the ``part`` behind the point, which are summed apart. A result
that does not fit its decimal type is null; it never stops a job.

Numbers below 10^20 keep 18 places, below 10^28 ten, and larger ones, up to 10^36, two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsmith.errors import Checked
from rowsmith.functions.casts import numeric_text

_WHOLE, _PART = "decimal(38,0)", "decimal(38,18)"


def _parts(number: Column) -> Column:
    part = number % 1
    return F.struct((number - part).cast(_WHOLE).alias("whole"), part.cast(_PART).alias("part"))


def split(decimal: Column) -> Column:
    """The parts of a decimal; null stays null."""
    return F.when(decimal.isNotNull(), _parts(decimal))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def number(c) -> Checked:
    """The parts of numeric text (or a number); other text, or a number from 10^36 on, is an error."""
    text = numeric_text(c)
    value = F.coalesce(*(_with(text.value.try_cast(f"decimal(38,{places})"), split) for places in (18, 10, 2)))
    return Checked(value, F.coalesce(text.error, F.when(text.value.isNotNull() & value.isNull(), F.concat(F.lit("number out of range: "), text.value))))


def value(parts: Column, places: int) -> Column:
    """The number as ``decimal(38, places)``, rounded half-up; null if it does not fit."""
    kind = f"decimal(38,{places})"
    over = parts["part"] % 1
    whole = F.try_add(parts["whole"], (parts["part"] - over).cast(_WHOLE))
    # a sum of decimals of full width would lose a place, so its type is one digit narrower
    return F.try_add(whole.try_cast(f"decimal(37,{places})"), F.round(over, places).cast(f"decimal({places + 1},{places})")).try_cast(kind)


def _divided(parts: Column, n: Column, places: int) -> Column:
    n = n.cast("decimal(18,0)")
    rest = parts["whole"] % n
    share = F.try_divide((rest + parts["part"]).try_cast("decimal(37,18)"), n)
    return value(F.struct(F.try_divide(parts["whole"] - rest, n).try_cast(_WHOLE).alias("whole"), share.try_cast(_PART).alias("part")), places)


def _total(parts: Column) -> Column:
    return F.struct(F.try_sum(parts["whole"]).alias("whole"), F.try_sum(parts["part"]).alias("part"))


def total(parts: Column, places: int = 2) -> Column:
    """Aggregate: the sum of non-null numbers; 0 when there are none."""
    return F.when(F.count(parts) == 0, F.lit(0).cast(f"decimal(38,{places})")).otherwise(value(_total(parts), places))


def mean(parts: Column, places: int = 10) -> Column:
    """Aggregate: the mean of non-null numbers, half-up; null when there are none."""
    return F.when(F.count(parts) > 0, _divided(_total(parts), F.count(parts), places))


def _list_total(numbers: Column) -> Column:
    zero = F.struct(F.lit(0).cast(_WHOLE).alias("whole"), F.lit(0).cast(_PART).alias("part"))

    def add(so_far: Column, x: Column) -> Column:
        return F.struct(F.try_add(so_far["whole"], x["whole"]).cast(_WHOLE).alias("whole"), F.try_add(so_far["part"], x["part"]).cast(_PART).alias("part"))

    return F.aggregate(F.filter(numbers, lambda x: x.isNotNull()), zero, add)


def list_total(numbers: Column, places: int = 2) -> Column:
    """The sum of a list's non-null numbers; 0 for an empty list, null for a null one."""
    return value(_list_total(numbers), places)


def list_mean(numbers: Column, places: int = 10) -> Column:
    """The mean of a list's non-null numbers, half-up; null when there are none."""
    n = F.size(F.filter(numbers, lambda x: x.isNotNull()))
    return F.when(n > 0, _divided(_list_total(numbers), n, places))
