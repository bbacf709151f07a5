"""Daily revenue, scorer drift, memberships, cart lines, price ranges and whole records, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowsmith.functions import casts
from rowsmith.operators import records
from rowsmith.plans import aligned, batches, orders


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def fetched(spark, folder, endpoint, *bodies):
    at = dt.datetime(2026, 3, 1)
    rows = [(i, endpoint, i, at, 200, body if isinstance(body, str) or body is None else json.dumps({endpoint: body})) for i, body in enumerate(bodies)]
    table(spark, folder, "api_pages", rows, "page_id long, endpoint string, page_no int, fetched_at timestamp, http_status int, body string")


def test_daily_revenue_counts_replayed_orders_once(spark, tmp_path):
    rows = [(1, "a", "2026-03-01T23:30:00-01:00", "5", "EUR"), (2, "a", "2026-03-01T10:00:00Z", "7.005", "EUR"), (3, None, "2026-03-01T11:00:00Z", None, "EUR"),
            (4, None, "2026-03-01T11:00:00Z", "1e25", "EUR"), (5, "b", None, "2", None), (6, "c", "2026-03-01T10:00:00Z", "9", "EUR"), (7, "c", "2026-03-01", "9", "EUR"), (8, "d", None, "x", None)]
    table(spark, tmp_path, "api_orders", rows, "rec_no long, order_ref string, createdAt string, total string, currency string")
    run = orders.run_daily_revenue(spark, str(tmp_path))
    assert {tuple(r) for r in run.result.collect()} == {(dt.date(2026, 3, 1), "EUR", 3, Decimal("10000000000000000000000007.01")), (None, None, 1, Decimal("2.00"))}
    assert {r.rec_no for r in run.rejects.collect()} == {7, 8}


def test_scorer_drift(spark, tmp_path):
    nan = float("nan")
    table(spark, tmp_path, "order_scores", [(1, "m", 0.1), (2, "m", 0.3), (3, "m", None), (4, "n", nan), (5, "m", 0.5)], "rec_no long, model string, score double")
    table(spark, tmp_path, "order_rescores", [(1, "low", 0.3), (2, "low", 0.2), (3, "low", 0.5), (4, None, 0.5), (5, "low", 0.5)], "rec_no long, band string, score double")
    got = {tuple(r) for r in aligned.scorer_drift(spark, str(tmp_path)).collect()}
    assert got == {("m", "low", 4, 3, 1, 1, Decimal("0.0333333333")), ("n", None, 1, 0, 0, 0, None)}


def test_failing_pairs_are_kept_whole(spark, tmp_path):
    table(spark, tmp_path, "api_orders", [(1, "a", "5.555"), (2, "b", "free")], "rec_no long, order_ref string, total string")
    table(spark, tmp_path, "order_scores", [(1, 0.5, "scored"), (2, 0.7, "scored")], "rec_no long, score double, status string")
    good, kept = sorted(aligned.select_keep_on_error(spark, str(tmp_path)).collect(), key=lambda r: r.order_no is None)
    assert good[:3] == (1, Decimal("5.56"), 0.5) and good.kept is None
    assert kept[:3] == (None, None, None) and kept.kept.asDict() == {"rec_no": 2, "order_ref": "b", "total": "free", "score": 0.7, "status": "scored"}


def test_memberships(spark, tmp_path):
    rows = [("x", {"memberOf": ["g", "G", None, "g"], "cn": ["X", "Y"], "mail": [""]}), ("y", {"MemberOf": ["g"]}), ("z", {"memberOf": ["g"], "mail": ["z@z"]})]
    table(spark, tmp_path, "directory_entries", rows, "dn string, attributes map<string,array<string>>")
    assert {tuple(r) for r in batches.directory_memberships(spark, str(tmp_path)).collect()} == {("g", "x", "X", None), ("G", "x", "X", None), ("g", "z", None, "z@z")}


def test_lists_inside_structs_are_unnested_alone(spark):
    df = spark.sql("select 1 k, named_struct('n', 'x', 'in', named_struct('items', array(5, null))) u")
    assert [r.asDict(True) for r in records.unnest(df, "u.in.items", "item").collect()] == [{"k": 1, "u": {"n": "x"}, "item": i} for i in (5, None)]
    df = spark.sql("select 1 k, named_struct('items', array(5)) u")
    assert records.unnest(df, "u.items", "item").columns == ["k", "item"]


def test_texts_true_and_false_decide_a_filter(spark):
    df = spark.createDataFrame([("true",), ("FALSE",), ("yes",), (None,)], "t string")
    assert [r.t for r in records.kept(records.filter_rows(df, F.col("t"), "SKIP"), "SKIP").collect()] == ["true"]
    assert sorted(r.t or "" for r in records.kept(records.filter_rows(df, F.col("t"), "KEEP"), "KEEP").collect()) == ["", "true", "yes"]


def test_extremes_compare_within_one_kind(spark):
    groups = {
        "number": ["10", "9.5", "null", "-1e3", "-0.5"], "text": ['"10"', '"9"', '"b"'], "mixed": ["1", '"1"'],
        "other": ["true", "2"], "none": ["null", None], "large": ["1e40"], "same": ["7", "7"],
    }
    table = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v string")
    times = spark.sql("SELECT 'time' AS g, CAST(t AS VARIANT) AS v FROM VALUES (TIMESTAMP '2024-01-02 00:00:00'), (TIMESTAMP '2023-12-31 10:00:00') AS x(t)")
    values = table.select("g", F.parse_json("v").alias("v")).union(times)
    ends = {"low": records.smallest(F.col("v")), "high": records.largest(F.col("v"))}
    casts = dict.fromkeys(ends, records.of_one_kind)
    got = {r.g: (r.low, r.high) for r in records.aggregate(values, ["g"], ends, casts, on_error="NULL").collect()}
    low, high = got.pop("time")
    assert low.startswith("2023-12-31 10:00:00") and high.startswith("2024-01-02 00:00:00")
    assert float(got["number"][0]) == -1000 and got["number"][1] == "10"
    assert got == {"number": got["number"], "text": ("10", "b"), "mixed": (None, None), "other": (None, None), "none": (None, None), "large": (None, None), "same": ("7", "7")}
    kept = records.aggregate(values, ["g"], ends, casts, on_error="SKIP")
    assert {r.g for r in kept.collect()} == {"number", "text", "none", "same", "time"}
    with pytest.raises(Exception, match="values of several kinds: number, text"):
        records.aggregate(values.where("g = 'mixed'"), ["g"], ends, casts).collect()
