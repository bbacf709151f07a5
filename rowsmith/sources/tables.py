"""Keyed tables that later runs merge into (upsert by key, newest wins).

A table is a folder of immutable snapshots ``snapshot=<n>``; a merge reads the
newest complete snapshot, combines it with the new rows, keeps the newest row
per key and writes the next snapshot.  Keeping the newest row is an
aggregation (``max`` of a struct led by the ordering columns), which combines
map-side, so a key repeated a million times costs a partial aggregate per task
rather than one task holding all of its rows.  Because the winner depends only
on the ordering columns, merging batches in any order gives the same table.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SNAPSHOT = "snapshot="
_ATTEMPT = "attempt="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def snapshots(spark: SparkSession, table: str) -> dict[int, str]:
    """Complete snapshots of ``table``: number to folder of its first finished attempt.

    A write that died half-way leaves an attempt without a success marker; it
    is ignored, and the next write of that snapshot uses a fresh attempt.
    """
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return {}
    found: dict[int, str] = {}
    for snap in fs.listStatus(root):
        name = snap.getPath().getName()
        if not name.startswith(_SNAPSHOT):
            continue
        done = sorted(
            a.getPath().toString() for a in fs.listStatus(snap.getPath())
            if a.getPath().getName().startswith(_ATTEMPT) and fs.exists(a.getPath().suffix("/_SUCCESS"))
        )
        if done:
            found[int(name[len(_SNAPSHOT):])] = done[0]
    return found


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete snapshot of ``table``, or None when it has none."""
    snaps = snapshots(spark, table)
    return spark.read.parquet(snaps[max(snaps)]) if snaps else None


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, found with one aggregation."""
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(o).alias(f"__o{i}") for i, o in enumerate(order)], F.struct(*payload).alias("__row"))
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col("__best.__row")[c].alias(c) for c in payload]).select(*df.columns)


def merge_latest(spark: SparkSession, table: str, updates: DataFrame, keys: Sequence[str],
                 order: Sequence[str], batch: tuple[str, int] | None = None) -> DataFrame:
    """Upsert ``updates`` into ``table`` by ``keys``; the greatest ``order`` wins.

    ``batch`` names the updates, as a stream's name and the number of its
    micro-batch.  A batch that a complete snapshot already holds (a replay after
    a restart) rewrites nothing; the same number from another stream is merged.
    """
    snaps = snapshots(spark, table)
    mark = f"{_ATTEMPT}{batch[0]}.{batch[1]}." if batch is not None else _ATTEMPT
    if batch is not None and any(path.rsplit("/", 1)[-1].startswith(mark) for path in snaps.values()):
        return spark.read.parquet(snaps[max(snaps)])
    target = max(snaps) + 1 if snaps else 0
    combined = updates
    if snaps:
        combined = spark.read.parquet(snaps[max(snaps)]).unionByName(updates)
    merged = latest_per_key(combined, keys, order)
    path = f"{table}/{_SNAPSHOT}{target}/{mark}{uuid.uuid4().hex}"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
