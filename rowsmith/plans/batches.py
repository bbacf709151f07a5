"""Jobs over event-batch messages (``event_batches``) and directory exports
(``directory_entries``).

A batch is one row holding a list of events; per-batch work (wrapping,
sorting, folding) runs inside the row with higher-order functions, so a
batch of thousands of events is still one row's work.  Flattening to one
row per event is a generator (``posexplode``) with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.errors import JobResult
from rowsmith.sources.work import read_table


def batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The event-batch messages table."""
    return read_table(spark, sf_dir, "event_batches")


def wrap_event_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One envelope per batch restating each event as a deposit of its value and currency."""
    def wrap(e):
        return F.when(e.isNotNull(), F.struct(
            e["eventId"].alias("eventId"),
            F.array(F.struct(e["value"].alias("value"), e["currency"].alias("currency"))).alias("deposit"),
        ))

    items = F.transform(F.coalesce(F.col("batch"), F.array().cast("array<struct<eventId:string,value:bigint,currency:string>>")), wrap)
    return batches(spark, sf_dir).select("batch_id", items.alias("items"))


def sort_batch_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Event ids sorted by value (descending, nulls last, then id, then position) and the value total."""
    keyed = F.transform(
        "batch",
        lambda e, i: F.when(e.isNotNull(), F.struct(
            e["value"].isNull().alias("k0"),
            (F.lit(0).cast("decimal(20,0)") - e["value"].cast("decimal(20,0)")).alias("k1"),
            e["eventId"].alias("k2"),
            i.alias("k3"),
            e["eventId"].alias("id"),
        )),
    )
    present = F.filter(keyed, lambda x: x.isNotNull())
    total = F.aggregate(F.col("batch"), F.lit(0).cast("bigint"),
                        lambda acc, e: acc + F.coalesce(e["value"], F.lit(0).cast("bigint")))
    return batches(spark, sf_dir).where(F.col("batch").isNotNull()).select(
        "batch_id",
        F.transform(F.sort_array(present), lambda x: x["id"]).alias("sorted_ids"),
        total.alias("value_total"),
    )


def run_event_batch_totals(spark: SparkSession, sf_dir: str) -> JobResult:
    """Count, sum and mean (half-even, 2 places) per batch; batches holding nulls are quarantined."""
    b = batches(spark, sf_dir).where(F.col("batch").isNotNull())
    has_null = F.exists("batch", lambda e: e.isNull() | e["value"].isNull())
    total = F.aggregate(F.col("batch"), F.lit(0).cast("bigint"), lambda acc, e: acc + e["value"])
    n = F.size("batch")
    good = b.where(~has_null).select(
        "batch_id", n.cast("int").alias("events"), total.cast("double").alias("value_sum"),
        F.when(n > 0, F.bround(total.cast("double") / n, 2)).alias("value_avg"),
    )
    quarantine = b.where(has_null).select("batch_id", F.lit("batch holds a null event or value").alias("reason"))
    return JobResult(good, quarantine)


def event_batch_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, sum and mean (half-even, 2 places) per batch; batches holding nulls are quarantined.

    Rejects and counters are stored in the run folder; ``run_event_batch_totals`` gives them as tables.
    """
    return run_event_batch_totals(spark, sf_dir).with_side_outputs("event_batch_totals")


def event_rows(df: DataFrame) -> DataFrame:
    """One row per batch element with its 0-based position and the batch's producer and send time."""
    return df.select("batch_id", "producer", "sent_at", F.posexplode("batch").alias("pos", "e")).select(
        "batch_id", F.col("pos").cast("int"), "producer", "sent_at",
        F.col("e.eventId").alias("eventId"), F.col("e.value").alias("value"), F.col("e.currency").alias("currency"),
    )


def batch_event_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Event batches exploded into one row per event."""
    return event_rows(batches(spark, sf_dir))


# --- directory --------------------------------------------------------------------

DIRECTORY_FIELDS = [("mail", "mail"), ("cn", "cn"), ("given_name", "givenName"), ("sn", "sn"), ("uid", "uid"),
                    ("title", "title"), ("phone", "telephoneNumber")]


def _first(attribute: str) -> Column:
    """The first value of an entry's attribute; null when there is none or it is empty."""
    return F.nullif(F.get(F.try_element_at("attributes", F.lit(attribute)), 0), F.lit(""))


def directory_memberships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Who belongs to which directory group, with name and mail address: one row for each group and entry."""
    groups = F.array_distinct(F.array_compact(F.try_element_at("attributes", F.lit("memberOf"))))
    return read_table(spark, sf_dir, "directory_entries").select(F.explode(groups).alias("group_dn"), "dn", _first("cn").alias("cn"), _first("mail").alias("mail"))


def directory_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First value of each single-valued attribute and all group memberships joined with '|'."""
    d = read_table(spark, sf_dir, "directory_entries")
    member_of = F.try_element_at("attributes", F.lit("memberOf"))
    return d.select(
        "dn", *[_first(a).alias(name) for name, a in DIRECTORY_FIELDS],
        F.when(F.size(member_of) > 0, F.array_join(member_of, "|")).alias("member_of"),
    )


# --- reference SQL (DuckDB, tables registered as views under their names) ------------------

BATCH_EVENT_ROWS_SQL = """
SELECT batch_id, (generate_subscripts(batch, 1) - 1)::INTEGER AS pos, producer, sent_at,
       unnest(batch).eventId AS eventId, unnest(batch).value AS value, unnest(batch).currency AS currency
FROM event_batches
"""

EVENT_BATCH_TOTALS_SQL = """
SELECT batch_id, len(batch)::INTEGER AS events,
       coalesce(list_sum(list_transform(batch, lambda e: e.value)), 0)::DOUBLE AS value_sum,
       CASE WHEN len(batch) > 0 THEN round_even(list_sum(list_transform(batch, lambda e: e.value))::DOUBLE / len(batch), 2) END
           AS value_avg
FROM event_batches
WHERE batch IS NOT NULL
  AND len(list_filter(batch, lambda e: e IS NULL OR e.value IS NULL)) = 0
"""

DIRECTORY_FLATTEN_SQL = """
SELECT dn,
       nullif(attributes['mail'][1], '') AS mail, nullif(attributes['cn'][1], '') AS cn,
       nullif(attributes['givenName'][1], '') AS given_name, nullif(attributes['sn'][1], '') AS sn,
       nullif(attributes['uid'][1], '') AS uid, nullif(attributes['title'][1], '') AS title,
       nullif(attributes['telephoneNumber'][1], '') AS phone,
       CASE WHEN len(attributes['memberOf']) > 0 THEN array_to_string(attributes['memberOf'], '|') END AS member_of
FROM directory_entries
"""

WRAP_EVENT_BATCHES_SQL = """
SELECT batch_id,
       list_transform(coalesce(batch, []), lambda e: CASE WHEN e IS NOT NULL THEN
           {'eventId': e.eventId, 'deposit': [{'value': e.value, 'currency': e.currency}]} END) AS items
FROM event_batches
"""

SORT_BATCH_EVENTS_SQL = """
WITH e AS (
  SELECT batch_id, batch, generate_subscripts(batch, 1) AS pos, unnest(batch) AS ev FROM event_batches WHERE batch IS NOT NULL),
s AS (
  SELECT batch_id,
         list(ev.eventId ORDER BY ev.value DESC NULLS LAST, ev.eventId ASC NULLS FIRST, pos) FILTER (WHERE ev IS NOT NULL) AS sorted_ids
  FROM e GROUP BY batch_id)
SELECT b.batch_id, coalesce(s.sorted_ids, []) AS sorted_ids,
       coalesce(list_sum(list_transform(b.batch, lambda x: x.value)), 0)::BIGINT AS value_total
FROM event_batches b LEFT JOIN s USING (batch_id) WHERE b.batch IS NOT NULL
"""
