"""Jobs that align the order feed with the risk scorer's output by position.

The scorer read ``api_orders`` in feed order and wrote one row per record, so
row i of each (by ``rec_no``) belong together.  Alignment numbers rows without
a global window (see ``rowsmith.operators.align``) and then joins on the
position; unequal lengths fail before anything is written unless the job
stops at the shorter input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.errors import JobResult, observed
from rowsmith.functions import casts, exact, lists, logic
from rowsmith.operators import align
from rowsmith.sources import records as record_files
from rowsmith.sources.work import read_table, run_folder


def _inputs(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "api_orders"), read_table(spark, sf_dir, "order_scores")


def run_enrich_orders_with_scores(spark: SparkSession, sf_dir: str) -> JobResult:
    """Keep aligned pairs with total > 100 and score > 0.8; undecidable pairs are quarantined."""
    o, s = _inputs(spark, sf_dir)
    # Only the fields the rule reads travel through the position join.
    o, s = o.select("rec_no", "order_ref", "total"), s.select("rec_no", "score")
    aligned, _ = align.align_structs([o, s], ["rec_no", "rec_no"], unique_keys=True)
    total = casts.to_decimal(F.col("`$1`.total"))
    pred = logic.left_and(
        logic.compare(total, ">", F.lit(100).cast(casts.WORK_DECIMAL)),
        F.col("`$2`.score") > F.lit(0.8),
    )
    flagged = aligned.select(
        F.col("`$1`.rec_no").alias("rec_no"),
        F.col("`$1`.order_ref").alias("order_ref"),
        F.round(total.value, 2).try_cast("decimal(18,2)").alias("amount"),
        F.col("`$2`.score").try_cast("decimal(4,3)").alias("score"),
        pred.value.alias("__keep"),
        F.coalesce(pred.error, F.when(pred.value.isNull(), F.lit("predicate is null"))).alias("__why"),
    )
    result = flagged.where(F.col("__keep") & F.col("__why").isNull()).drop("__keep", "__why")
    quarantine = flagged.where(F.col("__why").isNotNull()).select("rec_no", F.col("__why").alias("reason"))
    return JobResult(result, quarantine)


def enrich_orders_with_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep aligned pairs with total > 100 and score > 0.8; undecidable pairs are quarantined.

    Rejects and counters are stored in the run folder; ``run_enrich_orders_with_scores`` gives them as tables.
    """
    return run_enrich_orders_with_scores(spark, sf_dir).with_side_outputs("enrich_orders_with_scores")


def merge_order_score_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge order and score at the same position; the score feed wins shared names."""
    o, s = _inputs(spark, sf_dir)
    return align.zip_rows([o, s], ["rec_no", "rec_no"], unique_keys=True, on_conflict="RIGHT")


def zip_orders_scores_left(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge order and score at the same position; the order feed wins shared names."""
    o, s = _inputs(spark, sf_dir)
    return align.zip_rows([o, s], ["rec_no", "rec_no"], unique_keys=True, on_conflict="LEFT")


def run_zip_conflict_skip(spark: SparkSession, sf_dir: str) -> JobResult:
    """Merge sparse records by position, dropping pairs where both sides carry a shared field."""
    o, s = _inputs(spark, sf_dir)
    a = o.select("rec_no", "order_ref", "total")
    b = s.select("rec_no", "order_ref", "score")  # rec_no orders B; it is not one of B's fields
    aligned, _ = align.align_structs([a, b], ["rec_no", "rec_no"], unique_keys=True)
    left, right = F.col("`$1`"), F.col("`$2`")
    conflict = left["order_ref"].isNotNull() & right["order_ref"].isNotNull()
    flagged = aligned.select(
        left["rec_no"].alias("rec_no"),
        F.coalesce(left["order_ref"], right["order_ref"]).alias("order_ref"),
        left["total"].alias("total"),
        right["score"].alias("score"),
        conflict.alias("__conflict"),
    )
    flagged, seen = observed(flagged, processed=F.count(F.lit(1)), dropped=F.count_if("__conflict"))
    return JobResult(flagged.where(~F.col("__conflict")).drop("__conflict"), seen=seen)


def zip_three_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders and the outputs of two scorers, row by row; the later feed wins on shared names, even with a null."""
    feeds = [read_table(spark, sf_dir, name) for name in ("api_orders", "order_scores", "order_rescores")]
    return align.zip_rows(feeds, ["rec_no"] * 3, on_conflict="RIGHT", unique_keys=True)


def merge_keyless_files(spark: SparkSession, orders_path: str, scores_path: str) -> DataFrame:
    """Orders beside their scores, from Parquet files in which nothing but the order of rows tells which belong together.

    Row i of the one input meets row i of the other, however many files each has. On shared names the scores win.
    """
    return align.zip_rows([spark.read.parquet(path) for path in (orders_path, scores_path)], [None, None], on_conflict="RIGHT")


def zip_conflict_skip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge sparse records by position, dropping pairs where both sides carry a shared field.

    Rejects and counters are stored in the run folder; ``run_zip_conflict_skip`` gives them as tables.
    """
    return run_zip_conflict_skip(spark, sf_dir).with_side_outputs("zip_conflict_skip")


def select_scores_keep_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aligned projection of score and a scored flag, with every order field copied beside it."""
    o, s = _inputs(spark, sf_dir)
    s = s.select("rec_no", "score", "status")
    aligned, _ = align.align_structs([o, s], ["rec_no", "rec_no"], unique_keys=True)
    return aligned.select(
        *[F.col("`$1`")[c].alias(c) for c in o.columns],
        F.col("`$2`.score").alias("score"),
        logic.equals(F.col("`$2`.status"), F.lit("scored")).alias("scored"),
    )


def run_select_truncated_scores(spark: SparkSession, sf_dir: str) -> JobResult:
    """Pair orders with successful scores by position, stopping at the shorter input."""
    o, s = _inputs(spark, sf_dir)
    scored = s.where(F.col("status") == "scored")
    aligned, counts = align.align_structs([o.select("rec_no"), scored.select("rec_no", "score")],
                                          ["rec_no", "rec_no"], unique_keys=True, on_mismatch="SKIP")
    result = aligned.select(
        F.col("`$1`.rec_no").alias("order_rec_no"),
        F.col("`$2`.rec_no").alias("score_rec_no"),
        F.col("`$2`.score").alias("score"),
    )
    lengths = spark.range(1).select(F.lit(counts[0]).cast("bigint").alias("orders"), F.lit(counts[1]).cast("bigint").alias("scores"))
    return JobResult(result, counter_frame=lengths, extras={"input_lengths": counts})


def select_truncated_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair orders with successful scores by position, stopping at the shorter input.

    Rejects and counters are stored in the run folder; ``run_select_truncated_scores`` gives them as tables.
    """
    return run_select_truncated_scores(spark, sf_dir).with_side_outputs("select_truncated_scores")


def zip_filter_map_chain(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three stored steps: zip orders with scores, keep scored rows, map to typed columns."""
    out = out_dir or run_folder(spark, "zip_filter_map_chain")
    o, s = _inputs(spark, sf_dir)
    align.zip_rows([o, s], ["rec_no", "rec_no"], unique_keys=True, on_conflict="RIGHT").write.parquet(f"{out}/merged")
    merged = spark.read.parquet(f"{out}/merged")
    merged.where(logic.equals("status", F.lit("scored"))).write.parquet(f"{out}/filtered")
    filtered = spark.read.parquet(f"{out}/filtered")
    filtered.select(
        "rec_no",
        F.col("user.id").alias("customer_id"),
        F.round(casts.to_decimal("total").value, 2).try_cast("decimal(18,2)").alias("total_spent"),
        "score",
    ).write.parquet(f"{out}/typed")
    return spark.read.parquet(f"{out}/typed")


def binary_handoff_select(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge by position (later input wins), hand off as a binary file, read typed fields back."""
    out = out_dir or run_folder(spark, "binary_handoff_select")
    o, s = _inputs(spark, sf_dir)
    aligned, _ = align.align_structs([o, s], ["rec_no", "rec_no"], unique_keys=True)
    record_files.write_binary(aligned.select(*align.merged_columns([o, s])), f"{out}/merged")
    return record_files.read_binary(spark, f"{out}/merged").select("rec_no", "order_ref", "score", "status")


def scorer_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a second scorer's output differs from the first one's for the same orders, per model and risk band.

    A score that is null, infinite or no number is not compared. Changes are taken in decimals from the scores as written.
    """
    first, second = (read_table(spark, sf_dir, name) for name in ("order_scores", "order_rescores"))
    pairs, _ = align.align_structs([first.select("rec_no", "model", "score"), second.select("rec_no", "band", "score")], ["rec_no"] * 2, unique_keys=True)
    before, after = (F.when(F.abs(c) < float("inf"), c) for c in (F.col("`$1`.score"), F.col("`$2`.score")))
    change = F.try_subtract(*(c.cast("string").try_cast("decimal(37,18)") for c in (after, before)))
    pairs = pairs.select(
        F.col("`$1`.model").alias("model"), F.col("`$2`.band").alias("band"), (before.isNotNull() & after.isNotNull()).alias("both"),
        (after > before).alias("up"), (after < before).alias("down"), exact.split(change).alias("change"),
    )
    return pairs.groupBy("model", "band").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("both").alias("compared"), F.count_if("up").alias("raised"), F.count_if("down").alias("lowered"),
        exact.mean(F.col("change")).alias("mean_change"),
    )


def select_keep_on_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed amount and score of each order; a pair whose total is no number is kept whole in ``kept``, beside null projections."""
    o, s = _inputs(spark, sf_dir)
    fields = {
        "order_no": lambda pair: pair[0]["rec_no"],
        "amount": lambda pair: casts.to_rounded(pair[0]["total"], 2, "decimal(18,2)"),
        "risk": lambda pair: pair[1]["score"],
    }
    return align.select_rows([o.select("rec_no", "order_ref", "total"), s.select("rec_no", "score", "status")], ["rec_no"] * 2, fields=fields, on_error="KEEP", unique_keys=True)


# --- reference SQL (DuckDB, tables registered as views under their names) ------------------

MERGE_ORDER_SCORE_FEEDS_SQL = """
WITH o AS (SELECT *, row_number() OVER (ORDER BY rec_no) AS pos FROM api_orders),
     s AS (SELECT *, row_number() OVER (ORDER BY rec_no) AS pos FROM order_scores)
SELECT s.rec_no, o.feed_file, s.order_ref, o."user", o.createdAt, o.country, o.active, o.total, o.currency,
       o.items, s.score, s.status, s.model, s.scored_at
FROM o JOIN s USING (pos)
"""

ZIP_ORDERS_SCORES_LEFT_SQL = """
WITH o AS (SELECT *, row_number() OVER (ORDER BY rec_no) AS pos FROM api_orders),
     s AS (SELECT *, row_number() OVER (ORDER BY rec_no) AS pos FROM order_scores)
SELECT o.rec_no, o.feed_file, o.order_ref, o."user", o.createdAt, o.country, o.active, o.total, o.currency,
       o.items, s.score, s.status, s.model, s.scored_at
FROM o JOIN s USING (pos)
"""

SELECT_TRUNCATED_SCORES_SQL = """
WITH o AS (SELECT rec_no, row_number() OVER (ORDER BY rec_no) AS pos FROM api_orders),
     s AS (SELECT rec_no, score, row_number() OVER (ORDER BY rec_no) AS pos FROM order_scores WHERE status = 'scored')
SELECT o.rec_no AS order_rec_no, s.rec_no AS score_rec_no, s.score FROM o JOIN s USING (pos)
"""

ENRICH_ORDERS_WITH_SCORES_SQL = r"""
WITH o AS (SELECT *, row_number() OVER (ORDER BY rec_no) AS pos FROM api_orders),
     s AS (SELECT score, row_number() OVER (ORDER BY rec_no) AS pos FROM order_scores),
     j AS (SELECT o.rec_no, o.order_ref, s.score,
                  CASE WHEN regexp_full_match(o.total, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(o.total AS DECIMAL(38,18)) END AS t
           FROM o JOIN s USING (pos))
SELECT rec_no, order_ref, round(t, 2)::DECIMAL(18,2) AS amount, score::DECIMAL(4,3) AS score
FROM j WHERE t > 100 AND score > 0.8
"""

SELECT_SCORES_KEEP_INPUTS_SQL = """
WITH o AS (SELECT *, row_number() OVER (ORDER BY rec_no) AS pos FROM api_orders),
     s AS (SELECT score AS s_score, status AS s_status, row_number() OVER (ORDER BY rec_no) AS pos FROM order_scores)
SELECT rec_no, feed_file, order_ref, "user", createdAt, country, active, total, currency, items,
       s_score AS score, s_status IS NOT DISTINCT FROM 'scored' AS scored
FROM o JOIN s USING (pos)
"""

ZIP_CONFLICT_SKIP_SQL = """
WITH o AS (SELECT rec_no, order_ref, total, row_number() OVER (ORDER BY rec_no) AS pos FROM api_orders),
     s AS (SELECT order_ref AS s_ref, score, row_number() OVER (ORDER BY rec_no) AS pos FROM order_scores)
SELECT rec_no, coalesce(order_ref, s_ref) AS order_ref, total, score
FROM o JOIN s USING (pos) WHERE order_ref IS NULL OR s_ref IS NULL
"""

ZIP_FILTER_MAP_CHAIN_SQL = r"""
WITH o AS (SELECT *, row_number() OVER (ORDER BY rec_no) AS pos FROM api_orders),
     s AS (SELECT rec_no AS s_rec, score, status, row_number() OVER (ORDER BY rec_no) AS pos FROM order_scores)
SELECT s_rec AS rec_no, "user".id AS customer_id,
       CASE WHEN regexp_full_match(total, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN round(TRY_CAST(total AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS total_spent, score
FROM o JOIN s USING (pos) WHERE status = 'scored'
"""

BINARY_HANDOFF_SELECT_SQL = """
WITH o AS (SELECT row_number() OVER (ORDER BY rec_no) AS pos FROM api_orders),
     s AS (SELECT rec_no, order_ref, score, status, row_number() OVER (ORDER BY rec_no) AS pos FROM order_scores)
SELECT rec_no, order_ref, score, status FROM o JOIN s USING (pos)
"""


def task_run_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run report of a flow of four tasks: select, map, unnest, aggregate; records in error are skipped.

    All counts come from one aggregation over the aligned feeds.
    """
    o, s = _inputs(spark, sf_dir)
    pairs, _ = align.align_structs([o.select("rec_no", "active", "country", "items"), s.select("rec_no", "score")], ["rec_no", "rec_no"], unique_keys=True)
    score, order = F.col("`$2`.score"), F.col("`$1`")
    prices = F.transform(order["items"], lambda item: item["price"])
    chosen = F.coalesce(score > 0.5, F.lit(False))
    mapped = chosen & casts.to_boolean(order["active"]).error.isNull()
    size = F.when(mapped & order["items"].isNotNull(), F.size(prices)).otherwise(0)
    n = pairs.agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(score.isNull()).alias("unscored"), F.count_if(chosen).alias("chosen"),
        F.count_if(mapped).alias("mapped"), F.coalesce(F.sum(size), F.lit(0)).alias("elements"),
        F.coalesce(F.sum(F.when(size > 0, lists.bad_numbers(prices))), F.lit(0)).alias("bad_prices"),
        F.count_distinct(F.when(size > 0, F.struct(order["country"]))).alias("countries"),
    )
    col, none = F.col, F.lit(0)
    tasks = {
        "select": (col("pairs"), col("unscored"), col("pairs") - col("chosen"), col("chosen")),
        "map": (col("chosen"), col("chosen") - col("mapped"), col("chosen") - col("mapped"), col("mapped")),
        "unnest": (col("mapped"), none, none, col("elements")),
        "aggregate": (col("elements"), col("bad_prices"), col("bad_prices"), col("countries")),
    }
    names = ("processed", "failed", "dropped", "written")
    rows = [F.struct(F.lit(task).alias("task"), *(c.cast("bigint").alias(name) for c, name in zip(counts, names))) for task, counts in tasks.items()]
    return n.select(F.inline(F.array(*rows)))
