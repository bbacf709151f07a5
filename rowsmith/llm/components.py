"""Connected components of a link table of any size, as rounds of joins on stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.store import stored


def connected(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id reaches, as ``id, component``.

    ``links`` has the long columns ``a`` and ``b``; order, repeats and loops do not matter, and rows
    with a null are ignored. Ids without a link to another id are not returned.

    Each round hangs every id below the smallest id next to it, first for its larger neighbours, then
    for its smaller ones, until nothing moves. The number of rounds grows with the logarithm of the
    longest chain. No neighbourhood is collected: the smallest neighbour is an aggregate.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("a is not null and b is not null and hi > lo").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("lo", "hi")).toDF("hi", "lo")
        smallest = both.groupBy("hi").agg(F.min("lo").alias("low"))
        larger = both.where("lo > hi").join(smallest, "hi").select(F.col("lo").alias("hi"), F.least("hi", "low").alias("lo"))
        smaller = larger.groupBy("hi").agg(F.min("lo").alias("low"))
        edges = stored(
            larger.join(smaller, "hi").select(F.when(F.col("lo") == F.col("low"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("low").alias("lo")).distinct(), "links"
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
        before = state
