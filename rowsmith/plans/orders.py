"""Jobs over the raw order feed (``api_orders``).

Records arrive as decoded JSON: scalars other than ``rec_no`` and item
quantities are still text, and much of it is dirty.  These jobs cast strictly,
aggregate exactly in decimals, and set failing records aside with a reason.
All aggregations are plain ``groupBy`` with partial (map-side) aggregation,
so a customer holding a large share of the feed is combined per task before
the shuffle rather than landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.errors import JobResult, Policy, raise_on_first_failure
from rowsmith.functions import arith, casts, exact, lists, logic
from rowsmith.functions.casts import WORK_DECIMAL
from rowsmith.operators import records
from rowsmith.sources import records as record_files
from rowsmith.sources.work import read_table, run_folder

def customer_id() -> F.Column:
    """``user.id``, null through a null user."""
    return F.col("user.id")


def orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw order feed."""
    return read_table(spark, sf_dir, "api_orders")


def _quarantine(df: DataFrame, reason: F.Column) -> DataFrame:
    return df.where(reason.isNotNull()).select("rec_no", reason.alias("reason"))


# --- aggregates -------------------------------------------------------------

def run_avg_order_total_by_country(spark: SparkSession, sf_dir: str) -> JobResult:
    """Average order total per country (exact, 10 decimals); bad totals quarantined."""
    t = exact.number("total")
    base = records.with_column_once(orders(spark, sf_dir).select("rec_no", "country", "total"), "t", t.value).select("*", t.error.alias("err"))
    ok = F.col("err").isNull()
    result = base.groupBy("country").agg(
        F.count_if(ok).alias("orders"),
        exact.mean(F.when(ok, F.col("t"))).alias("avg_total"),
    )
    return JobResult(result, _quarantine(base, F.col("err")))


def avg_order_total_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average order total per country (exact, 10 decimals); bad totals quarantined.

    Rejects and counters are stored in the run folder; ``run_avg_order_total_by_country`` gives them as tables.
    """
    return run_avg_order_total_by_country(spark, sf_dir).with_side_outputs("avg_order_total_by_country")


def sku_price_text_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per SKU, the smallest and largest price text, compared as text by code point."""
    items = orders(spark, sf_dir).select(F.explode("items").alias("item")).where(F.col("item").isNotNull())
    return items.groupBy(F.col("item.sku").alias("sku")).agg(
        F.count(F.lit(1)).alias("items"),
        F.min("item.price").alias("min_price"),
        F.max("item.price").alias("max_price"),
    )


def first_last_country_by_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First and last non-null country per customer in feed order."""
    return orders(spark, sf_dir).groupBy(customer_id().alias("customer_id")).agg(
        F.count(F.lit(1)).alias("orders"),
        records.first_non_null(F.col("country"), F.col("rec_no")).alias("first_country"),
        records.last_non_null(F.col("country"), F.col("rec_no")).alias("last_country"),
    )


def run_user_spend_whole_units(spark: SparkSession, sf_dir: str) -> JobResult:
    """Total spend per customer as a whole number; groups with a fraction are dropped and reported."""
    t = exact.number("total")
    base = records.with_column_once(orders(spark, sf_dir).select("rec_no", customer_id().alias("customer_id"), "total"), "t", t.value).select("*", t.error.alias("err"))
    ok = F.col("err").isNull()
    grouped = base.groupBy("customer_id").agg(
        F.count_if(ok).alias("orders"),
        exact.total(F.when(ok, F.col("t")), 18).alias("sum"),
    )
    whole = casts.to_long(F.col("sum").cast("string"))
    typed = grouped.select("customer_id", "orders", whole.value.alias("spend"), F.when(F.col("sum").isNull(), F.lit("number out of range")).otherwise(whole.error).alias("err"))
    result = typed.where(F.col("err").isNull()).drop("err")
    dropped_groups = typed.where(F.col("err").isNotNull()).select("customer_id", F.col("err").alias("reason"))
    return JobResult(result, _quarantine(base, F.col("err")), extras={"dropped_groups": dropped_groups})


def user_spend_whole_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total spend per customer as a whole number; groups with a fraction are dropped and reported.

    Rejects and counters are stored in the run folder; ``run_user_spend_whole_units`` gives them as tables.
    """
    return run_user_spend_whole_units(spark, sf_dir).with_side_outputs("user_spend_whole_units")


def dirty_spend_by_user_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spend per customer; any unreadable total nulls that customer's spend."""
    t = exact.number("total")
    base = records.with_column_once(orders(spark, sf_dir).select(customer_id().alias("customer_id"), "total"), "t", t.value).select("*", t.error.alias("err"))
    g = base.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("err").isNotNull()).alias("bad_totals"),
        exact.total(F.col("t")).alias("s"),
    )
    return g.select(
        "customer_id",
        "orders",
        F.when(F.col("bad_totals") == 0, F.col("s")).alias("spend"),
        "bad_totals",
    )


def run_customer_country_totals(spark: SparkSession, sf_dir: str) -> JobResult:
    """Per customer and country: orders, exact spend and latest order time; failing records quarantined."""
    t = exact.number("total")
    ts = casts.to_timestamp("createdAt")
    feed = orders(spark, sf_dir).select("rec_no", customer_id().alias("customer_id"), "country", "total", "createdAt")
    base = records.with_column_once(feed, "t", t.value).select(
        "rec_no", "customer_id", "country", "t", ts.value.alias("ts"),
        F.coalesce(t.error, ts.error).alias("err"),
    )
    ok = F.col("err").isNull()
    result = base.groupBy("customer_id", "country").agg(
        F.count_if(ok).cast("int").alias("order_count"),
        exact.total(F.when(ok, F.col("t"))).alias("total_spent"),
        F.max(F.when(ok, F.col("ts"))).alias("last_order_at"),
    )
    return JobResult(result, _quarantine(base, F.col("err")))


def customer_country_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per customer and country: orders, exact spend and latest order time; failing records quarantined.

    Rejects and counters are stored in the run folder; ``run_customer_country_totals`` gives them as tables.
    """
    return run_customer_country_totals(spark, sf_dir).with_side_outputs("customer_country_totals")


# --- per-record expressions ---------------------------------------------------

def order_item_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per order: item count and price sum, mean, min and max; an unreadable price nulls the statistics."""
    rows = records.with_column_once(orders(spark, sf_dir).select("rec_no", "items"), "numbers", lists.numbers(F.transform("items", lambda x: x["price"])))
    has, numbers = F.col("items").isNotNull(), F.col("numbers")
    bad = F.exists("items", lambda x: x["price"].isNotNull() & ~x["price"].rlike(casts.NUMERIC_TEXT))
    good = has & ~F.coalesce(bad, F.lit(False))
    return rows.select(
        "rec_no",
        F.when(has, F.size("items")).cast("int").alias("item_count"),
        F.when(good, exact.list_total(numbers, 2)).alias("price_sum"),
        F.when(good, exact.list_mean(numbers, 10)).alias("price_avg"),
        F.when(good, exact.value(F.array_min(numbers), 2)).alias("price_min"),
        F.when(good, exact.value(F.array_max(numbers), 2)).alias("price_max"),
        (has & F.coalesce(bad, F.lit(False))).alias("bad_price"),
    )


def first_item_sku(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First item's SKU and second item's price; short, empty and null lists give null."""
    return orders(spark, sf_dir).select(
        "rec_no",
        lists.element("items", 0)["sku"].alias("first_sku"),
        lists.element("items", 1)["price"].alias("second_price"),
    )


def item_price_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parallel price and SKU lists, nulls kept in place."""
    return orders(spark, sf_dir).select(
        "rec_no",
        lists.expand("items", lambda x: x["price"]).alias("prices"),
        lists.expand("items", lambda x: x["sku"]).alias("skus"),
    )


def line_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per order line: exact amount and share of the order total; unreadable operands null the field."""
    rows = orders(spark, sf_dir).select("rec_no", "total", F.posexplode("items").alias("item_pos", "item"))
    rows = rows.where(F.col("item").isNotNull())
    price, total = casts.numeric_text(F.col("item.price")), casts.numeric_text("total")
    amount = arith.multiply(price, F.col("item.quantity"))
    return rows.select(
        "rec_no",
        F.col("item_pos").cast("int"),
        F.round(amount.value, 4).cast("decimal(38,4)").alias("line_amount"),
        arith.divide(price, total).value.alias("share"),
        (price.error.isNotNull() | total.error.isNotNull()).alias("failed"),
    )


EU_COUNTRIES = ["FR", "DE", "ES", "IT", "NL", "PL"]


def order_rule_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule flags with record-expression semantics (null-safe equality, left-deciding and)."""
    over = logic.compare(casts.to_decimal("total"), ">", F.lit(100).cast(WORK_DECIMAL))
    eu = logic.left_and(logic.member_of("country", EU_COUNTRIES), over)
    return orders(spark, sf_dir).select(
        "rec_no",
        logic.equals("currency", F.lit("EUR")).alias("is_eur"),
        over.value.alias("over_100"),
        eu.value.alias("eu_over_100"),
        (over.error.isNotNull() | eu.error.isNotNull()).alias("failed"),
    )


CAST_FIELDS = ["total_dec", "total_float", "total_int", "created_ts", "active_bool"]


def cast_order_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strict casts of order text; each failure nulls its field and is listed in failed_fields."""
    checked = {
        "total_dec": casts.to_rounded("total", 2, "decimal(18,2)"),
        "total_float": casts.to_double("total"),
        "total_int": casts.to_long("total"),
        "created_ts": casts.to_timestamp("createdAt"),
        "active_bool": casts.to_boolean("active"),
    }
    failed = F.array_compact(F.array(*[F.when(c.error.isNotNull(), F.lit(n)) for n, c in checked.items()]))
    return orders(spark, sf_dir).select(
        "rec_no", *[c.value.alias(n) for n, c in checked.items()], failed.alias("failed_fields")
    )


def stringify_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items as JSON text and numbers as decimal text, for string-only consumers."""
    return orders(spark, sf_dir).select(
        "rec_no",
        F.to_json(F.col("items"), {"ignoreNullFields": "false"}).alias("items_text"),
        lists.element("items", 0)["quantity"].cast("string").alias("first_quantity_text"),
        F.col("total").alias("total_text"),
    )


def contact_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contact by fallback (email, customer id, order reference) and a 'Last, First' label."""
    return orders(spark, sf_dir).select(
        "rec_no",
        F.coalesce(F.col("user.email"), F.col("user.id"), F.col("order_ref")).alias("contact"),
        F.concat_ws("", F.col("user.name.last"), F.lit(", "), F.col("user.name.first")).alias("label"),
    )


def map_keep_original_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed customer id and decimal total, every other original field kept."""
    src = orders(spark, sf_dir)
    return records.map_fields(
        src,
        {
            "customer_id": customer_id(),
            "total": casts.to_rounded("total", 2, "decimal(18,2)"),
        },
        keep_original=True,
        on_error=Policy.NULL,
    )


# --- normalisation ------------------------------------------------------------

def normalized_with_errors(src: DataFrame) -> DataFrame:
    """Typed order columns plus ``__errors`` (field, message) and ``__bad`` (offending text)."""
    prices = F.transform(F.filter("items", lambda x: x.isNotNull()), lambda x: x["price"])
    first_bad = lists.first_bad_number(prices)
    total = F.when(F.col("items").isNotNull(), F.round(lists.decimal_sum(lists.decimals(prices)), 2)).cast("decimal(38,2)")
    ts = casts.to_timestamp("createdAt")
    active = casts.to_boolean("active")
    errors = F.array_compact(F.array(
        F.when(ts.error.isNotNull(), F.struct(F.lit("created_at").alias("field"), F.col("createdAt").alias("bad_value"), ts.error.alias("message"))),
        F.when(first_bad.isNotNull(), F.struct(F.lit("total_spent").alias("field"), first_bad.alias("bad_value"), F.concat(F.lit("not a number: "), first_bad).alias("message"))),
        F.when(active.error.isNotNull(), F.struct(F.lit("is_active").alias("field"), F.col("active").alias("bad_value"), active.error.alias("message"))),
    ))
    return src.select(
        "rec_no",
        customer_id().alias("customer_id"),
        F.concat_ws("", F.col("user.name.first"), F.lit(" "), F.col("user.name.last")).alias("full_name"),
        ts.value.alias("created_at"),
        total.alias("total_spent"),
        active.value.alias("is_active"),
        errors.alias(records.ERRORS),
    )


NORMALIZED_COLUMNS = ["rec_no", "customer_id", "full_name", "created_at", "total_spent", "is_active"]


def normalized_passing(flagged: DataFrame) -> DataFrame:
    """Typed rows of records without a failing field."""
    return flagged.where(F.size(records.ERRORS) == 0).select(*NORMALIZED_COLUMNS)


def normalized_rejects(flagged: DataFrame) -> DataFrame:
    """One row per failing field of each failing record."""
    return flagged.where(F.size(records.ERRORS) > 0).select("rec_no", F.inline(records.ERRORS))


def run_normalize_orders(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> JobResult:
    """Normalise orders: typed table (JSON Lines without null fields) plus a rejects table.

    The casts run once: the flagged rows are stored, and the typed output, the
    JSON Lines files and the rejects are all read from that stored copy.
    """
    out = out_dir or run_folder(spark, "normalize_orders")
    normalized_with_errors(orders(spark, sf_dir)).write.parquet(f"{out}/flagged")
    flagged = spark.read.parquet(f"{out}/flagged")
    result = normalized_passing(flagged)
    rej = normalized_rejects(flagged).select("rec_no", "field", "message")
    record_files.write_records(result, f"{out}/orders")
    rej.write.parquet(f"{out}/rejects")
    extras = {"orders_path": f"{out}/orders", "rejects_path": f"{out}/rejects", "flagged_path": f"{out}/flagged"}
    return JobResult(result, rej, extras=extras)


def normalize_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalise orders: typed table (JSON Lines without null fields) plus a rejects table.

    Main result only; ``run_normalize_orders`` also gives rejects and counters.
    """
    return run_normalize_orders(spark, sf_dir).result


def order_run_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counters of the normalisation job: processed, passed, failed, dropped (one row)."""
    flagged = normalized_with_errors(orders(spark, sf_dir))
    bad = F.size(records.ERRORS) > 0
    return flagged.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(~bad).alias("passed"),
        F.count_if(bad).alias("failed"),
        F.count_if(bad).alias("dropped"),
    )


def order_field_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every failing field of every failing order, with the offending text and a reason."""
    return normalized_rejects(normalized_with_errors(orders(spark, sf_dir)))


def strict_order_cast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strict casts of the settled feed that fail the whole job on the first bad record (smallest rec_no)."""
    total = casts.to_rounded("total", 2, "decimal(18,2)")
    ts = casts.to_timestamp("createdAt")
    active = casts.to_boolean("active")
    typed = read_table(spark, sf_dir, "settled_orders").select(
        "rec_no",
        total.value.alias("total"),
        ts.value.alias("created_at"),
        active.value.alias("is_active"),
        F.coalesce(
            F.when(total.error.isNotNull(), F.concat(F.lit("total: "), total.error)),
            F.when(ts.error.isNotNull(), F.concat(F.lit("created_at: "), ts.error)),
            F.when(active.error.isNotNull(), F.concat(F.lit("is_active: "), active.error)),
        ).alias("__err"),
    )
    raise_on_first_failure(typed, "__err", "rec_no", "strict_order_cast")
    return typed.drop("__err")


# --- filter and unnest -----------------------------------------------------

def run_active_orders_keep(spark: SparkSession, sf_dir: str) -> JobResult:
    """Keep active orders; a flag that is not a boolean keeps the row (KEEP policy)."""
    marked = records.filter_rows(orders(spark, sf_dir).select("rec_no", "active"), casts.to_boolean("active"), Policy.KEEP)
    marked, seen = records.observed_filter(marked, Policy.KEEP)
    return JobResult(records.kept(marked, Policy.KEEP), seen=seen)


def active_orders_keep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep active orders; a flag that is not a boolean keeps the row (KEEP policy).

    Rejects and counters are stored in the run folder; ``run_active_orders_keep`` gives them as tables.
    """
    return run_active_orders_keep(spark, sf_dir).with_side_outputs("active_orders_keep")


ITEM_TYPE = "struct<sku:string,title:string,price:string,quantity:bigint>"


def order_item_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per item (null items kept) with its 0-based position."""
    return orders(spark, sf_dir).select("rec_no", F.posexplode("items").alias("item_pos", "item")).select(
        "rec_no", F.col("item_pos").cast("int"), "item"
    )


def order_items_with_parent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode items keeping every parent field and dropping the list."""
    exploded = records.unnest(orders(spark, sf_dir), "items", "item", position="item_pos")
    return exploded.select(*[c for c in exploded.columns if c not in ("item", "item_pos")], "item",
                           F.col("item_pos").cast("int"))


def run_active_item_rollup(spark: SparkSession, sf_dir: str) -> JobResult:
    """Unnest items, keep those priced above 100, and roll up per activity flag."""
    rows = orders(spark, sf_dir).select(
        casts.to_boolean("active").value.alias("is_active"), F.explode("items").alias("item")
    )
    price = exact.number(F.col("item.price"))
    above = (F.col("price.whole") > 100) | (F.col("price.whole") == 100) & (F.col("price.part") > 0)
    pred = F.when(F.col("item").isNotNull(), above)
    marked = records.filter_rows(records.with_column_once(rows, "price", price.value), pred, Policy.SKIP)
    marked, seen = records.observed_filter(marked, Policy.SKIP)
    kept_items = records.kept(marked, Policy.SKIP)
    result = kept_items.groupBy("is_active").agg(
        F.count(F.lit(1)).alias("item_count"),
        exact.total(F.col("price")).alias("price_sum"),
        exact.mean(F.col("price")).alias("price_avg"),
    )
    return JobResult(result, seen=seen)


def active_item_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unnest items, keep those priced above 100, and roll up per activity flag.

    Rejects and counters are stored in the run folder; ``run_active_item_rollup`` gives them as tables.
    """
    return run_active_item_rollup(spark, sf_dir).with_side_outputs("active_item_rollup")


# --- files ------------------------------------------------------------------

def export_orders_jsonl(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feed as JSON Lines without top-level nulls; return (rec_no, line) as written."""
    out = out_dir or run_folder(spark, "export_orders_jsonl")
    record_files.write_records(orders(spark, sf_dir), out)
    lines = spark.read.text(out)
    return lines.select(F.get_json_object("value", "$.rec_no").cast("bigint").alias("rec_no"), F.col("value").alias("line"))


def stage_orders_binary(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the feed in a typed columnar folder and read it back unchanged."""
    out = out_dir or run_folder(spark, "stage_orders_binary")
    record_files.write_binary(orders(spark, sf_dir), out)
    return record_files.read_binary(spark, out)



# --- amounts and sales -------------------------------------------------------------

def order_amount_due(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Amount due per order: the charged total, or else the sum of the item prices.

    Both are always read, so an unreadable one is reported even where the other would do.
    """
    prices = F.transform("items", lambda item: item["price"])
    total, active = casts.to_decimal("total"), casts.to_boolean("active")
    due = F.round(F.coalesce(total.value, lists.decimal_sum(lists.decimals(prices))), 2).cast("decimal(38,2)")
    bad_amount = total.error.isNotNull() | F.coalesce(lists.bad_numbers(prices) > 0, F.lit(False))
    bad_active = active.error.isNotNull()
    label = F.concat(F.coalesce("order_ref", F.lit("")), F.lit(" "), F.coalesce(F.lower("active"), F.lit("")))
    failed = F.array(F.when(bad_amount, F.lit("amount_due")), F.when(bad_active, F.lit("inactive")), F.when(bad_active, F.lit("label")))
    return orders(spark, sf_dir).select(
        "rec_no", F.when(~bad_amount, due).alias("amount_due"), (~active.value).alias("inactive"),
        F.when(~bad_active, label).alias("label"), F.array_compact(failed).alias("failed_fields"),
    )


def run_sku_sales(spark: SparkSession, sf_dir: str) -> JobResult:
    """Units, revenue and average price per product and currency; sales with an unreadable price are set aside."""
    sales = orders(spark, sf_dir).select("rec_no", "currency", F.posexplode("items").alias("item_pos", "item"))
    price = exact.number(F.col("item.price"))
    amount = arith.multiply(F.col("item.price"), F.col("item.quantity"))
    sales = sales.select(
        "rec_no", "item_pos", F.col("item.sku").alias("sku"), "currency", F.col("item.quantity").alias("quantity"),
        price.value.alias("price"), F.coalesce(price.error, amount.error).alias("error"), amount.value.alias("amount"),
    )
    # a failing sale adds nothing, but its group stays
    good = F.col("error").isNull()
    result = sales.groupBy("sku", "currency").agg(
        F.count_if(good).alias("sales"),
        F.coalesce(F.sum(F.when(good, F.col("quantity"))), F.lit(0)).cast("bigint").alias("units"),
        records.exact_sum(F.when(good, F.col("amount")), 2).alias("revenue"),
        exact.mean(F.when(good, F.col("price"))).alias("avg_price"),
    )
    return JobResult(result, sales.where(~good).select("rec_no", "item_pos", F.col("error").alias("reason")))


def sku_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units, revenue and average price per product and currency; rejects are stored in the run folder."""
    return run_sku_sales(spark, sf_dir).with_side_outputs("sku_sales")


def run_daily_revenue(spark: SparkSession, sf_dir: str) -> JobResult:
    """Orders and revenue per UTC day and currency. Of records that share a reference only the last one counts, also if it then fails."""
    feed = orders(spark, sf_dir).select("rec_no", "order_ref", "createdAt", "total", "currency")
    alone = F.when(F.col("order_ref").isNull(), F.col("rec_no"))
    last = feed.groupBy("order_ref", alone.alias("alone")).agg(F.max(F.struct("rec_no", "createdAt", "total", "currency")).alias("last")).select("last.*")
    total, at = exact.number("total"), casts.to_timestamp("createdAt")
    day = F.date_from_unix_date(F.floor(F.unix_seconds(at.value) / 86400).cast("int"))
    read = last.select("rec_no", day.alias("order_day"), "currency", total.value.alias("total"), F.coalesce(total.error, at.error).alias("error"))
    result = read.where("error is null").groupBy("order_day", "currency").agg(F.count(F.lit(1)).alias("orders"), exact.total(F.col("total")).alias("revenue"))
    return JobResult(result, _quarantine(read, F.col("error")))


def daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue per day and currency, replayed orders counted once; failing records are stored in the run folder."""
    return run_daily_revenue(spark, sf_dir).with_side_outputs("daily_revenue")


# --- reference SQL (DuckDB, tables registered as views under their names) ------------------

NUMERIC_TEXT_SQL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

AVG_ORDER_TOTAL_BY_COUNTRY_SQL = f"""
SELECT country,
       count(*) FILTER (WHERE total IS NULL OR regexp_full_match(total, {NUMERIC_TEXT_SQL}))::BIGINT AS orders,
       round(avg(TRY_CAST(total AS DECIMAL(38,18))) FILTER (WHERE regexp_full_match(total, {NUMERIC_TEXT_SQL})), 10)
           AS avg_total
FROM api_orders GROUP BY country
"""

SKU_PRICE_TEXT_RANGE_SQL = """
WITH items AS (SELECT unnest(items) AS item FROM api_orders)
SELECT item.sku AS sku, count(*)::BIGINT AS items,
       min(item.price COLLATE "binary") AS min_price, max(item.price COLLATE "binary") AS max_price
FROM items WHERE item IS NOT NULL GROUP BY item.sku
"""

FIRST_LAST_COUNTRY_BY_USER_SQL = """
SELECT "user".id AS customer_id, count(*)::BIGINT AS orders,
       arg_min(country, rec_no) FILTER (WHERE country IS NOT NULL) AS first_country,
       arg_max(country, rec_no) FILTER (WHERE country IS NOT NULL) AS last_country
FROM api_orders GROUP BY "user".id
"""

DIRTY_SPEND_BY_USER_NULL_SQL = f"""
SELECT "user".id AS customer_id, count(*)::BIGINT AS orders,
       CASE WHEN count(*) FILTER (WHERE total IS NOT NULL AND NOT regexp_full_match(total, {NUMERIC_TEXT_SQL})) = 0
            THEN round(coalesce(sum(TRY_CAST(total AS DECIMAL(38,18))), 0), 2) END AS spend,
       count(*) FILTER (WHERE total IS NOT NULL AND NOT regexp_full_match(total, {NUMERIC_TEXT_SQL}))::BIGINT AS bad_totals
FROM api_orders GROUP BY "user".id
"""

USER_SPEND_WHOLE_UNITS_SQL = f"""
WITH g AS (
  SELECT "user".id AS customer_id,
         count(*) FILTER (WHERE total IS NULL OR regexp_full_match(total, {NUMERIC_TEXT_SQL}))::BIGINT AS orders,
         coalesce(sum(TRY_CAST(total AS DECIMAL(38,18))) FILTER (WHERE regexp_full_match(total, {NUMERIC_TEXT_SQL})), 0) AS s
  FROM api_orders GROUP BY "user".id)
SELECT customer_id, orders, s::BIGINT AS spend FROM g WHERE s = floor(s)
"""

FIRST_ITEM_SKU_SQL = """
SELECT rec_no, items[1].sku AS first_sku, items[2].price AS second_price FROM api_orders
"""

ITEM_PRICE_LISTS_SQL = """
SELECT rec_no, list_transform(items, lambda x: x.price) AS prices, list_transform(items, lambda x: x.sku) AS skus
FROM api_orders
"""

CONTACT_LABELS_SQL = """
SELECT rec_no, coalesce("user".email, "user".id, order_ref) AS contact,
       concat_ws('', "user".name.last, ', ', "user".name.first) AS label
FROM api_orders
"""

ORDER_ITEM_ROWS_SQL = """
SELECT rec_no, (generate_subscripts(items, 1) - 1)::INTEGER AS item_pos, unnest(items) AS item
FROM api_orders
"""

ACTIVE_ITEM_ROLLUP_SQL = f"""
WITH items AS (
  SELECT CASE lower(active) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active, unnest(items) AS item
  FROM api_orders),
kept AS (
  SELECT is_active, TRY_CAST(item.price AS DECIMAL(38,18)) AS price FROM items
  WHERE item IS NOT NULL AND regexp_full_match(item.price, {NUMERIC_TEXT_SQL})
    AND TRY_CAST(item.price AS DECIMAL(38,18)) > 100)
SELECT is_active, count(*)::BIGINT AS item_count, round(sum(price), 2) AS price_sum,
       round(sum(price) / count(*), 10) AS price_avg
FROM kept GROUP BY is_active
"""

ORDER_RULE_FLAGS_SQL = f"""
WITH t AS (
  SELECT rec_no, currency, country, total,
         CASE WHEN regexp_full_match(total, {NUMERIC_TEXT_SQL}) THEN TRY_CAST(total AS DECIMAL(38,18)) > 100 END AS over_100,
         total IS NOT NULL AND NOT regexp_full_match(total, {NUMERIC_TEXT_SQL}) AS bad,
         coalesce(country IN ('FR','DE','ES','IT','NL','PL'), false) AS eu
  FROM api_orders)
SELECT rec_no, currency IS NOT DISTINCT FROM 'EUR' AS is_eur, over_100,
       CASE WHEN NOT eu THEN false ELSE over_100 END AS eu_over_100,
       bad AS failed
FROM t
"""

LINE_AMOUNTS_SQL = f"""
WITH i AS (
  SELECT rec_no, total, (generate_subscripts(items, 1) - 1)::INTEGER AS item_pos, unnest(items) AS item FROM api_orders)
SELECT rec_no, item_pos,
       round(TRY_CAST(item.price AS DECIMAL(38,10)) * item.quantity, 4) AS line_amount,
       CASE WHEN TRY_CAST(total AS DECIMAL(38,10)) <> 0 AND regexp_full_match(item.price, {NUMERIC_TEXT_SQL})
                 AND regexp_full_match(total, {NUMERIC_TEXT_SQL})
            THEN round(TRY_CAST(item.price AS DECIMAL(38,10))::DECIMAL(38,10) / TRY_CAST(total AS DECIMAL(38,10)), 10) END AS share,
       (item.price IS NOT NULL AND NOT regexp_full_match(item.price, {NUMERIC_TEXT_SQL}))
         OR (total IS NOT NULL AND NOT regexp_full_match(total, {NUMERIC_TEXT_SQL})) AS failed
FROM i WHERE item IS NOT NULL
"""

ORDER_ITEM_STATS_SQL = f"""
WITH p AS (
  SELECT rec_no, items, list_transform(items, lambda x: x.price) AS prices FROM api_orders),
q AS (
  SELECT rec_no, items, prices,
         len(list_filter(prices, lambda x: x IS NOT NULL AND NOT regexp_full_match(x, {NUMERIC_TEXT_SQL}))) > 0 AS bad,
         list_transform(list_filter(prices, lambda x: x IS NOT NULL), lambda x: TRY_CAST(x AS DECIMAL(38,18))) AS d
  FROM p)
SELECT rec_no, len(items)::INTEGER AS item_count,
       CASE WHEN items IS NOT NULL AND NOT bad THEN round(coalesce(list_sum(d), 0), 2) END AS price_sum,
       CASE WHEN items IS NOT NULL AND NOT bad AND len(d) > 0 THEN round(list_sum(d) / len(d), 10) END AS price_avg,
       CASE WHEN items IS NOT NULL AND NOT bad THEN round(list_min(d), 2) END AS price_min,
       CASE WHEN items IS NOT NULL AND NOT bad THEN round(list_max(d), 2) END AS price_max,
       coalesce(items IS NOT NULL AND bad, false) AS bad_price
FROM q
"""

CAST_ORDER_FIELDS_SQL = f"""
WITH t AS (
  SELECT rec_no, total, createdAt, active,
         CASE WHEN regexp_full_match(total, {NUMERIC_TEXT_SQL}) THEN TRY_CAST(total AS DECIMAL(38,18)) END AS d,
         CASE WHEN regexp_full_match(createdAt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
              THEN date_trunc('millisecond', TRY_CAST(createdAt AS TIMESTAMPTZ)) END AS ts,
         CASE lower(active) WHEN 'true' THEN true WHEN 'false' THEN false END AS b
  FROM api_orders),
u AS (
  SELECT *, CASE WHEN d = floor(d) THEN TRY_CAST(d AS BIGINT) END AS i FROM t)
SELECT rec_no, round(d, 2)::DECIMAL(18,2) AS total_dec, d::DOUBLE AS total_float, i AS total_int,
       ts AS created_ts, b AS active_bool,
       list_filter([CASE WHEN total IS NOT NULL AND d IS NULL THEN 'total_dec' END,
                    CASE WHEN total IS NOT NULL AND d IS NULL THEN 'total_float' END,
                    CASE WHEN total IS NOT NULL AND i IS NULL THEN 'total_int' END,
                    CASE WHEN createdAt IS NOT NULL AND ts IS NULL THEN 'created_ts' END,
                    CASE WHEN active IS NOT NULL AND b IS NULL THEN 'active_bool' END], lambda x: x IS NOT NULL) AS failed_fields
FROM u
"""

ISO_INSTANT_SQL = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})'"

_NORMALIZED_SQL = f"""
WITH t AS (
  SELECT rec_no, "user".id AS customer_id,
         concat_ws('', "user".name.first, ' ', "user".name.last) AS full_name,
         createdAt, active, items,
         CASE WHEN regexp_full_match(createdAt, {ISO_INSTANT_SQL})
              THEN date_trunc('millisecond', TRY_CAST(createdAt AS TIMESTAMPTZ)) END AS created_at,
         list_transform(list_filter(items, lambda x: x IS NOT NULL), lambda x: x.price) AS prices,
         CASE lower(active) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active
  FROM api_orders),
u AS (
  SELECT *, list_filter(prices, lambda p: p IS NOT NULL AND NOT regexp_full_match(p, {NUMERIC_TEXT_SQL}))[1] AS bad_price,
         CASE WHEN items IS NOT NULL THEN round(coalesce(list_sum(list_transform(list_filter(prices, lambda p: p IS NOT NULL),
              lambda p: TRY_CAST(p AS DECIMAL(38,18)))), 0), 2) END AS total_spent
  FROM t),
f AS (
  SELECT *, createdAt IS NOT NULL AND created_at IS NULL AS bad_created,
         active IS NOT NULL AND is_active IS NULL AS bad_active
  FROM u)
"""

NORMALIZE_ORDERS_SQL = _NORMALIZED_SQL + """
SELECT rec_no, customer_id, full_name, created_at, total_spent, is_active FROM f
WHERE NOT bad_created AND bad_price IS NULL AND NOT bad_active
"""

ORDER_RUN_COUNTERS_SQL = _NORMALIZED_SQL + """
SELECT count(*)::BIGINT AS processed,
       count(*) FILTER (WHERE NOT bad_created AND bad_price IS NULL AND NOT bad_active)::BIGINT AS passed,
       count(*) FILTER (WHERE bad_created OR bad_price IS NOT NULL OR bad_active)::BIGINT AS failed,
       count(*) FILTER (WHERE bad_created OR bad_price IS NOT NULL OR bad_active)::BIGINT AS dropped
FROM f
"""

ORDER_FIELD_REJECTS_SQL = _NORMALIZED_SQL + """
SELECT rec_no, field, bad_value, message FROM (
  SELECT rec_no, 'created_at' AS field, createdAt AS bad_value, 'not an ISO-8601 instant: ' || createdAt AS message FROM f WHERE bad_created
  UNION ALL
  SELECT rec_no, 'total_spent', bad_price, 'not a number: ' || bad_price FROM f WHERE bad_price IS NOT NULL
  UNION ALL
  SELECT rec_no, 'is_active', active, 'not a boolean: ' || active FROM f WHERE bad_active)
"""

CUSTOMER_COUNTRY_TOTALS_SQL = f"""
WITH t AS (
  SELECT "user".id AS customer_id, country,
         (total IS NOT NULL AND NOT regexp_full_match(total, {NUMERIC_TEXT_SQL}))
         OR (createdAt IS NOT NULL AND (NOT regexp_full_match(createdAt, {ISO_INSTANT_SQL})
                                        OR TRY_CAST(createdAt AS TIMESTAMPTZ) IS NULL)) AS bad,
         TRY_CAST(total AS DECIMAL(38,18)) AS t,
         date_trunc('millisecond', TRY_CAST(createdAt AS TIMESTAMPTZ)) AS ts
  FROM api_orders)
SELECT customer_id, country, count(*) FILTER (WHERE NOT bad)::INTEGER AS order_count,
       round(coalesce(sum(t) FILTER (WHERE NOT bad), 0), 2) AS total_spent,
       max(ts) FILTER (WHERE NOT bad) AS last_order_at
FROM t GROUP BY customer_id, country
"""

MAP_KEEP_ORIGINAL_ORDERS_SQL = f"""
SELECT rec_no, feed_file, order_ref, "user", createdAt, country, active, currency, items,
       "user".id AS customer_id,
       CASE WHEN regexp_full_match(total, {NUMERIC_TEXT_SQL}) THEN round(TRY_CAST(total AS DECIMAL(38,18)), 2) END AS total
FROM api_orders
"""

ACTIVE_ORDERS_KEEP_SQL = """
SELECT rec_no, active FROM api_orders WHERE lower(active) IS DISTINCT FROM 'false'
"""


def order_feed_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per feed file: how many records would fail each strict rule, and how many replay an earlier reference.

    A data-quality report to read before normalising a feed: one aggregation
    over the whole feed, plus one over order references for replays (a
    reference's occurrences after its first, counted in the file where they
    appear).
    """
    src = orders(spark, sf_dir)
    prices = F.transform(F.filter("items", lambda x: x.isNotNull()), lambda x: x["price"])
    flags = src.select(
        "feed_file", "order_ref", "rec_no",
        casts.to_decimal("total").error.isNotNull().alias("bad_total"),
        casts.to_timestamp("createdAt").error.isNotNull().alias("bad_created_at"),
        casts.to_boolean("active").error.isNotNull().alias("bad_active"),
        F.coalesce(lists.bad_numbers(prices) > 0, F.lit(False)).alias("bad_item_price"),
    )
    per_file = flags.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("bad_total").alias("bad_total"),
        F.count_if("bad_created_at").alias("bad_created_at"),
        F.count_if("bad_active").alias("bad_active"),
        F.count_if("bad_item_price").alias("bad_item_price"),
    )
    # Replays without a per-record join: count each reference per file first,
    # so a reference repeated millions of times is one row per file.
    ref_file = flags.where(F.col("order_ref").isNotNull()).groupBy("order_ref", "feed_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("rec_no").alias("first_in_file"))
    first_seen = ref_file.groupBy("order_ref").agg(F.min("first_in_file").alias("first_rec"))
    replays = ref_file.join(first_seen, "order_ref").groupBy("feed_file").agg(
        F.sum(F.col("n") - F.when(F.col("first_in_file") == F.col("first_rec"), 1).otherwise(0)).alias("replayed_refs"))
    return per_file.join(replays, "feed_file", "left").select(
        "feed_file", "records", "bad_total", "bad_created_at", "bad_active", "bad_item_price",
        F.coalesce(F.col("replayed_refs"), F.lit(0)).cast("bigint").alias("replayed_refs"),
    )


ORDER_ITEMS_WITH_PARENT_SQL = """
SELECT rec_no, feed_file, order_ref, "user", createdAt, country, active, total, currency,
       unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INTEGER AS item_pos
FROM api_orders
"""

ORDER_FEED_QUALITY_SQL = _NORMALIZED_SQL + f""",
q AS (
  SELECT o.feed_file, f.bad_created, f.bad_active, f.bad_price IS NOT NULL AS bad_price,
         o.total IS NOT NULL AND NOT regexp_full_match(o.total, {NUMERIC_TEXT_SQL}) AS bad_total,
         o.order_ref IS NOT NULL AND o.rec_no > min(o.rec_no) OVER (PARTITION BY o.order_ref) AS replay
  FROM api_orders o JOIN f USING (rec_no))
SELECT feed_file, count(*)::BIGINT AS records, count(*) FILTER (WHERE bad_total)::BIGINT AS bad_total,
       count(*) FILTER (WHERE bad_created)::BIGINT AS bad_created_at, count(*) FILTER (WHERE bad_active)::BIGINT AS bad_active,
       count(*) FILTER (WHERE bad_price)::BIGINT AS bad_item_price, count(*) FILTER (WHERE replay)::BIGINT AS replayed_refs
FROM q GROUP BY feed_file
"""

STAGE_ORDERS_BINARY_SQL = "SELECT * FROM api_orders"
