"""Streaming jobs: start, run until the available input is read, restart safely.

``start_*`` functions return the running ``StreamingQuery``; call them again
with the same folders after a stop and they resume from the checkpoint.  The
``*_stream`` functions with a ``(spark, sf_dir)`` signature run one
available-now pass into fresh folders and return the output table.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowsmith.functions import documents as doc
from rowsmith.operators import logs as lp
from rowsmith.operators.records import with_column_once
from rowsmith.plans import batches, logs, orders, pages
from rowsmith.sources.tables import merge_latest, read_latest
from rowsmith.sources.text import unquote
from rowsmith.sources.work import run_folder, table_path


def table_stream(spark: SparkSession, source_dir: str, table: str, files_per_trigger: int = 64) -> DataFrame:
    """Read a table as a stream of its files.

    A table stored as a folder of part files (the usual layout at scale) is
    streamed from that folder; a table stored as one file is streamed from its
    parent folder, filtered to files named like it, so new files of the same
    name pattern are picked up as they arrive.
    """
    path = table_path(source_dir, table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(source_dir)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (through the cluster's file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _file_sink(df: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode("append").option("path", out).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# --- log lines ------------------------------------------------------------------

def parsed_log_stream(lines: DataFrame) -> DataFrame:
    """Every line with logdate, loglevel and message of the application layout (null when unmatched)."""
    parsed = lp.parse_column(lines, "line", logs.APP_LAYOUT, "cap", text=unquote("line"))
    return parsed.select("line_id", "host", "shipped_at", "cap.logdate", "cap.loglevel", "cap.message")


def start_log_stream_parse(spark: SparkSession, source_dir: str, out: str, checkpoint: str,
                           available_now: bool = True, files_per_trigger: int = 64) -> StreamingQuery:
    """Parse log lines as they arrive into an append-only table; restart with the same folders to resume."""
    lines = table_stream(spark, source_dir, "log_lines", files_per_trigger)
    return _file_sink(parsed_log_stream(lines), out, checkpoint, available_now)


def log_stream_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse shipped lines continuously; one pass over what is available, then the appended table."""
    base = run_folder(spark, "log_stream_parse")
    start_log_stream_parse(spark, sf_dir, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/out")


# --- order feed ----------------------------------------------------------------------

def start_order_feed_stream(spark: SparkSession, source_dir: str, out: str, checkpoint: str,
                            available_now: bool = True, files_per_trigger: int = 64) -> tuple[StreamingQuery, StreamingQuery]:
    """Two appends from one feed: typed rows and rejects, each with its own checkpoint."""
    flagged = orders.normalized_with_errors(table_stream(spark, source_dir, "api_orders", files_per_trigger))
    typed = _file_sink(orders.normalized_passing(flagged), f"{out}/orders", f"{checkpoint}/orders", available_now)
    rejects = _file_sink(orders.normalized_rejects(flagged).select("rec_no", "field", "message"),
                         f"{out}/rejects", f"{checkpoint}/rejects", available_now)
    return typed, rejects


def order_feed_stream_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalise the order feed continuously; returns the appended typed rows."""
    base = run_folder(spark, "order_feed_stream_normalize")
    for q in start_order_feed_stream(spark, sf_dir, f"{base}/out", f"{base}/checkpoint"):
        q.awaitTermination()
    return spark.read.parquet(f"{base}/out/orders")


# --- event batches -----------------------------------------------------------------------

def start_event_batch_stream(spark: SparkSession, source_dir: str, out: str, checkpoint: str,
                             available_now: bool = True, files_per_trigger: int = 64) -> StreamingQuery:
    """Flatten event batches as they arrive into an append-only events table."""
    messages = table_stream(spark, source_dir, "event_batches", files_per_trigger)
    return _file_sink(batches.event_rows(messages), out, checkpoint, available_now)


def event_batch_stream_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten batches into event rows as they arrive; returns the appended events table."""
    base = run_folder(spark, "event_batch_stream_flatten")
    start_event_batch_stream(spark, sf_dir, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/out")


# --- product upserts ------------------------------------------------------------------------

def start_product_upsert_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                                available_now: bool = True, files_per_trigger: int = 64) -> StreamingQuery:
    """Merge each micro-batch's products priced above 500 into ``table`` (newest fetch wins).

    Snapshots are marked with the stream (known by its checkpoint folder) and the
    micro-batch, so a batch replayed after a restart merges nothing twice, while a
    new stream over an existing table adds to it.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def merge(batch: DataFrame, batch_id: int) -> None:
        p = with_column_once(batch, "v", doc.parse("body"))
        recs, bad_pages = pages.records_of(p, "products")
        kept, bad = pages.expensive_candidates(recs)
        merge_latest(spark, table, kept, ["id"], pages.NEWEST, batch=(stream, batch_id))
        (bad_pages.unionByName(bad).write.mode("errorifexists")
         .parquet(f"{table}_quarantine/batch={batch_id}/attempt={uuid.uuid4().hex}"))

    w = (table_stream(spark, source_dir, "api_pages", files_per_trigger).writeStream.foreachBatch(merge)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def product_upsert_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert expensive products as pages arrive; returns the target table."""
    base = run_folder(spark, "product_upsert_stream")
    start_product_upsert_stream(spark, sf_dir, f"{base}/products", f"{base}/checkpoint").awaitTermination()
    latest = read_latest(spark, f"{base}/products")
    if latest is None:
        return spark.createDataFrame([], "id bigint, title string, price decimal(18,2)")
    return latest.select("id", "title", "price")




# --- any layout on any text column ------------------------------------------------------------

def start_parse_stream(spark: SparkSession, source_dir: str, table: str, column: str, layout: str,
                       out: str, checkpoint: str, into: str = "parsed", available_now: bool = True,
                       files_per_trigger: int = 64) -> StreamingQuery:
    """Append every arriving row of ``table`` with ``into``, the struct of ``layout``'s captures.

    ``layout`` is a name from ``plans.logs.LAYOUTS`` or a pattern; unmatched
    rows are kept with a null struct, so nothing is dropped.
    """
    pattern = logs.LAYOUTS.get(layout, layout)
    rows = lp.parse_column(table_stream(spark, source_dir, table, files_per_trigger), column, pattern, into)
    return _file_sink(rows, out, checkpoint, available_now)
