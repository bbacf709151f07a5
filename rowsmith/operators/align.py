"""Positional alignment of several inputs: zip and select.

A DataFrame has no row order, so each input names a unique order key.  Its
rows are numbered 0..n-1 by that key without a global single-partition window:

* fast path: when the caller promises a unique key (``unique_keys``) and it is dense
  (count = max - min + 1), the position is ``key - min``, found with one aggregation;
* general path: range-partition by the key, sort inside partitions, number
  rows per partition, checkpoint (range boundaries are sampled, so the
  numbering must be pinned before offsets are derived), and add per-partition
  offsets.  Only one count per partition reaches the driver.

Inputs without a key keep the order they have in their Parquet files: name ``None``
as their key. Each row's place in its file and one count for each file give the position, without a sort.

Aligned inputs then meet in one equi-join on the position.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.errors import RecordError
from rowsmith.sources.work import checkpoint_root

POS = "__pos"
#: Up to so many files, their offsets are broadcast: a short row for each.
BROADCAST_FILES = 100_000


@dataclass
class Numbered:
    frame: DataFrame
    count: int


def number_file_rows(df: DataFrame) -> Numbered:
    """Add ``__pos``, the 0-based position of each row in the Parquet files that ``df`` reads.

    Files follow each other by folder, then by the number in a part file's name, then by name. Rows may have been filtered since
    they were read; the remaining ones are then numbered anew, which takes a range sort.
    """
    checkpoint_root(df.sparkSession)
    placed = df.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    files = placed.groupBy("__file").agg(F.count(F.lit(1)).alias("rows"), (F.max("__row") + 1).alias("end")).checkpoint(eager=True)
    totals = files.agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.count_if(F.col("rows") < F.col("end")).alias("filtered")).first()
    if not totals["files"]:
        return Numbered(df.withColumn(POS, F.lit(None).cast("bigint")), 0)
    name = F.substring_index("__file", "/", -1)
    folder = F.left("__file", F.length("__file") - F.length(name))
    number = F.regexp_extract(name, "^part-([0-9]+)", 1).try_cast("bigint")
    before = Window.orderBy(folder, number, name).rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("__file", F.coalesce(F.sum("end").over(before), F.lit(0)).alias("__start"))
    if totals["files"] <= BROADCAST_FILES:
        starts = F.broadcast(starts)
    numbered = placed.join(starts, "__file").withColumn(POS, F.col("__start") + F.col("__row")).drop("__file", "__start", "__row")
    if totals["filtered"]:
        again = number_rows(numbered.withColumnRenamed(POS, "__place"), "__place", assume_unique=True)
        return Numbered(again.frame.drop("__place"), again.count)
    return Numbered(numbered, int(totals["rows"]))


def number_rows(df: DataFrame, order_by: str | None, partitions: int | None = None, assume_unique: bool = False) -> Numbered:
    """Add ``__pos``, the 0-based position of each row by the key ``order_by``, or in its files if that is ``None``.

    With ``assume_unique`` (the key holds no value twice) a dense integer key
    is numbered directly as ``key - min``; otherwise, or when the key has
    gaps, rows are range-partitioned and numbered, ties in any fixed order.
    """
    if order_by is None:
        return number_file_rows(df)
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(order_by).alias("lo"),
        F.max(order_by).alias("hi"),
        F.count(order_by).alias("nn"),
    ).first()
    n = int(stats["n"])
    if n == 0:
        return Numbered(df.withColumn(POS, F.lit(None).cast("bigint")), 0)
    lo, hi = stats["lo"], stats["hi"]
    integral = isinstance(lo, int) and isinstance(hi, int)
    if assume_unique and integral and stats["nn"] == n and hi - lo + 1 == n:
        return Numbered(df.withColumn(POS, (F.col(order_by) - F.lit(lo)).cast("bigint")), n)
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(parts, F.col(order_by).asc_nulls_first())
        .sortWithinPartitions(F.col(order_by).asc_nulls_first())
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    counts = {r["__pid"]: r["c"] for r in ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("c")).collect()}
    offsets, running = [], 0
    for pid in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset_of = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("__pid") + 1)
    framed = ranged.withColumn(POS, F.col("__idx") + offset_of).drop("__pid", "__idx")
    return Numbered(framed, running)


def _check_lengths(counts: Sequence[int], on_mismatch: str, what: str) -> None:
    if on_mismatch == "FAIL" and len(set(counts)) > 1:
        raise RecordError(f"{what}: inputs have different lengths {list(counts)}")


def zip_rows(inputs: Sequence[DataFrame], order_by: Sequence[str | None], on_conflict: str = "FAIL",
             on_mismatch: str = "FAIL", unique_keys: bool = False) -> DataFrame:
    """Merge row i of every input into one row.

    ``on_conflict`` decides repeated column names: FAIL raises, LEFT keeps the
    first input's column and RIGHT the last input's, even when that value is
    null.  Unequal lengths fail (or, with ``on_mismatch='SKIP'``, stop at the
    shortest input).
    """
    numbered = [number_rows(df, key, assume_unique=unique_keys) for df, key in zip(inputs, order_by)]
    _check_lengths([n.count for n in numbered], on_mismatch, "zip")
    owner: dict[str, int] = {}
    for i, df in enumerate(inputs):
        for c in df.columns:
            if c in owner:
                if on_conflict == "FAIL":
                    raise RecordError(f"zip: column {c} occurs in more than one input")
                if on_conflict == "RIGHT":
                    owner[c] = i
            else:
                owner[c] = i
    names: list[str] = []
    for df in inputs:
        for c in df.columns:
            if c not in names:
                names.append(c)
    aliased = [n.frame.alias(f"in{i}") for i, n in enumerate(numbered)]
    joined = aliased[0]
    for i in range(1, len(aliased)):
        joined = joined.join(aliased[i], F.col(f"in0.{POS}") == F.col(f"in{i}.{POS}"), "inner")
    return joined.select(*[F.col(f"in{owner[c]}.`{c}`").alias(c) for c in names])


def align_structs(inputs: Sequence[DataFrame], order_by: Sequence[str | None], on_mismatch: str = "FAIL",
                  unique_keys: bool = False) -> tuple[DataFrame, list[int]]:
    """Pair row i of each input as struct columns ``$1`` .. ``$n`` (select's view).

    Returns the aligned frame and the input lengths.  With ``on_mismatch='SKIP'``
    alignment stops at the shortest input.
    """
    numbered = [number_rows(df, key, assume_unique=unique_keys) for df, key in zip(inputs, order_by)]
    counts = [n.count for n in numbered]
    _check_lengths(counts, on_mismatch, "select")
    sides = [
        n.frame.select(F.col(POS).alias(f"__p{i}"), F.struct(*[F.col(f"`{c}`") for c in inputs[i].columns]).alias(f"${i + 1}"))
        for i, n in enumerate(numbered)
    ]
    joined = sides[0]
    for i in range(1, len(sides)):
        joined = joined.join(sides[i], F.col("__p0") == F.col(f"__p{i}"), "inner")
    return joined.select(F.col("__p0").alias(POS), *[F.col(f"`${i + 1}`") for i in range(len(sides))]), counts


def merged_columns(inputs: Sequence[DataFrame]) -> list:
    """Columns of the merged row of aligned structs: later inputs win on shared names."""
    owner: dict[str, int] = {}
    names: list[str] = []
    for i, df in enumerate(inputs):
        for c in df.columns:
            owner[c] = i
            if c not in names:
                names.append(c)
    return [F.col(f"`${owner[c] + 1}`").getField(c).alias(c) for c in names]


def select_rows(inputs: Sequence[DataFrame], order_by: Sequence[str | None], where=None, fields: dict | None = None,
                keep_inputs: Sequence[int] = (), on_mismatch: str = "FAIL", on_error: str = "FAIL",
                unique_keys: bool = False) -> DataFrame:
    """Align inputs by position, filter, then project — the full positional select.

    ``where`` and ``fields`` are built from a function of the aligned frame's
    struct columns ``$1`` .. ``$n`` (pass a callable ``f(inputs) -> Column or
    Checked``; ``inputs[i]`` is the struct of input i+1) or from plain Columns
    over the merged names.  Without ``fields`` the merged row (later inputs win
    shared names) is emitted.  ``keep_inputs`` copies whole inputs (1-based,
    in list order) beside the projection.  On a predicate or projection error:
    FAIL raises, SKIP drops the row, KEEP emits the row with null projections
    and the merged row in the struct column ``kept``.
    """
    from rowsmith.errors import as_checked

    if on_error not in ("FAIL", "SKIP", "KEEP"):
        raise ValueError(f"select: on_error must be FAIL, SKIP or KEEP, not {on_error!r}")
    n = len(inputs)
    for k in keep_inputs:
        if k < 1 or k > n:
            raise RecordError(f"select: keep_inputs index {k} is outside 1..{n}")
    if n == 1:  # nothing to align, so no positions
        aligned = inputs[0].select(F.struct(*[F.col(f"`{c}`") for c in inputs[0].columns]).alias("$1"))
    else:
        aligned, _ = align_structs(inputs, order_by, on_mismatch, unique_keys)
    structs = [F.col(f"`${i + 1}`") for i in range(n)]
    merged = merged_columns(inputs)

    def build(spec):
        return as_checked(spec(structs) if callable(spec) else spec)

    pred = build(where) if where is not None else None
    checked = {name: build(spec) for name, spec in (fields or {}).items()}
    err = F.coalesce(F.lit(None).cast("string"), *[c.error for c in checked.values()])
    if pred is not None:  # rows that the predicate rules out are never projected, so they cannot fail
        undecided = F.coalesce(pred.error, F.when(pred.value.isNull(), F.lit("predicate is null")))
        err = F.when(undecided.isNotNull(), undecided).when(pred.value, err)
    if fields:
        body = [c.value.alias(name) for name, c in checked.items()]
        owner = {c: k for k in keep_inputs for c in inputs[k - 1].columns if c not in checked}  # later inputs win
        body += [F.col(f"`${k}`")[c].alias(c) for c, k in owner.items()]
    else:
        body = merged
    cols = [*body, err.alias("__error")]
    if pred is not None:
        cols.append(F.coalesce(pred.value, F.lit(False)).alias("__keep"))
    if on_error == "KEEP":
        cols.append(F.struct(*merged).alias("kept"))
    staged = aligned.select(*cols)
    keep_cond = F.col("__keep") if pred is not None else F.lit(True)
    if on_error == "FAIL":
        staged = staged.withColumn("__error", F.when(F.col("__error").isNotNull(), F.raise_error(
            F.concat(F.lit("select: "), F.col("__error")))).otherwise(F.col("__error")))
        out = staged.where(F.col("__error").isNull() & keep_cond)
    elif on_error == "SKIP":
        out = staged.where(F.col("__error").isNull() & keep_cond)
    else:
        names = [c for c in staged.columns if c not in ("__error", "__keep", "kept")]
        failed = F.col("__error").isNotNull()
        out = staged.where(failed | keep_cond).select(
            *[F.when(~failed, F.col(f"`{c}`")).alias(c) for c in names],
            F.when(failed, F.col("kept")).alias("kept"),
        )
    return out.drop("__error", "__keep")


def zip_records(inputs: Sequence[DataFrame], order_by: Sequence[str | None], record: str = "record",
                on_conflict: str = "FAIL", on_mismatch: str = "FAIL", unique_keys: bool = False) -> DataFrame:
    """Merge loosely typed records (a VARIANT object column ``record``) by position.

    A conflict is a key present in more than one record of a row, whatever
    its value (JSON null included).  FAIL raises, LEFT keeps the first
    record's value, RIGHT the last one's, and SKIP drops the row.  The
    result has the position and the merged ``record``.
    """
    numbered = [number_rows(df, key, assume_unique=unique_keys) for df, key in zip(inputs, order_by)]
    _check_lengths([n.count for n in numbered], on_mismatch, "zip")
    sides = [n.frame.select(F.col(POS).alias(f"__p{i}"),
                            F.try_variant_get(F.col(record), "$", "map<string,variant>").alias(f"__m{i}"))
             for i, n in enumerate(numbered)]
    joined = sides[0]
    for i in range(1, len(sides)):
        joined = joined.join(sides[i], F.col("__p0") == F.col(f"__p{i}"), "inner")
    empty = F.create_map().cast("map<string,variant>")
    maps = [F.coalesce(F.col(f"__m{i}"), empty) for i in range(len(sides))]
    def absent_from(other):
        return lambda k, v: ~F.map_contains_key(other, k)

    merged, conflict = maps[0], F.lit(False)
    for m in maps[1:]:
        overlap = F.arrays_overlap(F.map_keys(merged), F.map_keys(m))
        conflict = conflict | F.coalesce(overlap, F.lit(False))
        if on_conflict == "LEFT":
            merged = F.map_concat(merged, F.map_filter(m, absent_from(merged)))
        else:
            merged = F.map_concat(F.map_filter(merged, absent_from(m)), m)
    out = joined.select(F.col("__p0").alias(POS), F.to_variant_object(merged).alias(record), conflict.alias("__conflict"))
    if on_conflict == "FAIL":
        out = out.withColumn(record, F.when(F.col("__conflict"), F.raise_error(F.lit("zip: a key occurs in more than one record"))
                                            .cast("variant")).otherwise(F.col(record)))
    elif on_conflict == "SKIP":
        out = out.where(~F.col("__conflict"))
    return out.drop("__conflict")
