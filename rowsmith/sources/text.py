"""Text inputs: log lines as shippers deliver them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A whole line that is exactly one JSON string literal: quote, characters or
# valid escapes, quote, and nothing before or after (\z: not even a newline).
JSON_STRING_LINE = r'^"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"\z'


def unquote(line) -> Column:
    """Decode a line that is exactly one JSON string; leave any other line as is."""
    line = F.col(line) if isinstance(line, str) else line
    decoded = F.try_variant_get(F.try_parse_json(line), "$", "string")
    return F.when(F.startswith(line, F.lit('"')) & line.rlike(JSON_STRING_LINE), F.coalesce(decoded, line)).otherwise(line)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as one row per line in column ``value``, unquoting JSON-string lines."""
    return spark.read.text(path).select(unquote("value").alias("value"))
