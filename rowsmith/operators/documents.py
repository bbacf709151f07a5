"""Reshape JSON documents held in a column.

Callers express the reshaping as a function from the parsed document (a
VARIANT Column) to a result Column, using Spark's higher-order functions and
``rowsmith.functions.documents``; the operators handle parsing, no-match and
explosion.  All work is per row; nothing is shuffled.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, VariantType

from rowsmith.functions import documents as doc


def _document(df: DataFrame, column: str) -> Column:
    kind = df.schema[column].dataType
    if isinstance(kind, VariantType):
        return F.col(column)
    if isinstance(kind, StringType):
        return doc.parse(column)
    return F.to_variant_object(F.col(column))


def transform_value(df: DataFrame, column: str, expression: Callable[[Column], Column], into: str) -> DataFrame:
    """Add ``into``: the expression's result per document; null where it matches nothing or the text is not JSON."""
    return df.withColumn(into, expression(_document(df, column)))


def transform_items(df: DataFrame, column: str, expression: Callable[[Column], Column], into: str = "result",
                    explode: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """One output row per document result; documents with no result are dropped.

    With ``explode`` an array result gives one row per element (one level
    deep, nulls inside kept); otherwise the array stays whole.  An empty
    array counts as no match.
    """
    staged = df.select(*keep, expression(_document(df, column)).alias("__r"))
    result_type = staged.schema["__r"].dataType
    if isinstance(result_type, ArrayType):
        staged = staged.where(F.size("__r") > 0)
        if explode:
            return staged.select(*keep, F.explode("__r").alias(into))
        return staged.withColumnRenamed("__r", into)
    return staged.where(F.col("__r").isNotNull()).withColumnRenamed("__r", into)
