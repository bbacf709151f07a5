"""Sums, means and arithmetic against Python's decimals, for numbers of all sizes; nothing stops the job."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from rowsmith.functions import arith, casts, exact
from rowsmith.operators import records
from rowsmith.plans import orders

WIDE = Context(prec=120)


def rounded(x, places):
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP, context=WIDE)


def made_up_numbers(luck, n):
    return [f"{luck.choice(['', '-'])}{luck.randrange(10 ** luck.randint(1, 25))}.{luck.randrange(10**6)}" for _ in range(n)]


def test_decimal_sums_give_a_value_or_null(spark):
    rows = spark.createDataFrame([("6e19",), ("6e19",)], "t string").select(F.col("t").try_cast(casts.WORK_DECIMAL).alias("d"))
    assert rows.agg(records.exact_sum(F.col("d"), 2).alias("s"), records.exact_sum(F.col("d")).alias("n")).first()[:] == (Decimal("120000000000000000000.00"), None)


@pytest.mark.parametrize("a, b, product, quotient", [
    ("1e17", "1e17", None, "1"), ("1.5e-11", "3e-11", "0", "0.5"), ("1e18", "3", "3e18", "333333333333333333.333333"), ("12.345", "0", "0", None),
    ("0.1", "3", "0.3", "0.0333333333"), ("-7", "2", "-14", "-3.5"), (None, "2", None, None), ("1e40", "2", None, None),
])
def test_arithmetic_never_stops_a_job(spark, a, b, product, quotient):
    rows = spark.createDataFrame([(a, b)], "a string, b string")
    p, q = arith.multiply("a", "b"), arith.divide("a", "b")
    got = rows.select(p.value.alias("p"), p.error.alias("pe"), q.value.alias("q"), q.error.alias("qe")).first()
    assert got.p == (product and Decimal(product)) and got.q == (quotient and Decimal(quotient))
    assert (got.pe is None) == (a is None or product is not None)
    assert (got.qe is None) == (a is None or quotient is not None or b == "0")


@pytest.mark.parametrize("text, whole", [
    ("0.00000000000000000001", None), ("1.0", 1), ("1e3", 1000), ("1200e-2", 12), ("1205e-2", None), ("0e-99", 0), ("0e99", 0), ("9223372036854775807.000", 2**63 - 1), ("9223372036854775808", None), (".5e1", 5), ("+7.", 7), ("-0012", -12), ("1.5", None),
])
def test_whole_numbers_have_no_fraction_however_small(spark, text, whole):
    got = casts.to_long("t")
    row = spark.createDataFrame([(text,)], "t string").select(got.value.alias("v"), got.error.alias("e")).first()
    assert row.v == whole and (row.e is None) == (whole is not None)


def test_timestamps_without_a_zone_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = casts.to_timestamp("t")
        row = spark.sql("select timestamp_ntz'2026-03-01 10:00:00.123456' t").select(F.unix_millis(found.value).alias("ms"), found.error.alias("e")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.ms, row.e) == (1772359200123, None)


def test_item_statistics_and_line_amounts_of_extreme_prices(spark, tmp_path):
    item = "struct<sku:string,title:string,price:string,quantity:bigint>"
    rows = [(1, "1", [("a", "", "1e25", 2), ("b", "", "1", 1)]), (2, "3e-11", [("a", "", "1.5e-11", 1)]), (3, "x", [("a", "", "1e18", 1), ("a", "", "free", 1)])]
    spark.createDataFrame(rows, f"rec_no bigint, total string, items array<{item}>").write.parquet(str(tmp_path / "api_orders.parquet"))
    stats = {r.rec_no: r for r in orders.order_item_stats(spark, str(tmp_path)).collect()}
    assert (stats[1].price_sum, stats[1].price_min, stats[1].price_max, stats[1].bad_price) == (Decimal(10**25 + 1), 1, Decimal(10**25), False)
    assert stats[3].bad_price and stats[3].price_sum is None and stats[3].item_count == 2
    lines = {(r.rec_no, r.item_pos): r for r in orders.line_amounts(spark, str(tmp_path)).collect()}
    assert lines[1, 0].line_amount == 2 * 10**25 and not lines[1, 0].failed
    assert lines[2, 0].share == Decimal("0.5")
    assert lines[3, 0].line_amount == 10**18 and lines[3, 0].failed and lines[3, 1].failed
