"""Jobs on small tables written here, with expected rows written by hand. All lines and records are made up."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowsmith.errors import JobResult, observed
from rowsmith.functions.casts import to_long
from rowsmith.functions.patterns import PatternError, compile_pattern, read_definition_folder
from rowsmith.operators.records import aggregate
from rowsmith.plans import aligned, documents, logs, orders
from rowsmith.sources.work import checkpoint_root

SHIPPED = dt.datetime(2026, 1, 2, 0, 0, 5)
LINE_SCHEMA = "line_id long, host string, path string, line_no long, shipped_at timestamp, line string"
ORDER_SCHEMA = "rec_no long, order_ref string, country string, active string, total string, currency string, items array<struct<sku:string,title:string,price:string,quantity:bigint>>"


def lines_in(spark, folder, table, lines, path="/var/log/x", hosts=None):
    rows = [(i, hosts[i] if hosts else "h", path, i, SHIPPED, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def values(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


@pytest.mark.parametrize("line, layout, time", [
    ("at 2026-01-01T10:00:00.1239+02:00 and 2025-01-01 00:00:00", "iso", dt.datetime(2026, 1, 1, 8, 0, 0, 123000)),
    ("[01/Jan/2026:10:00:00 -0130]", "http", dt.datetime(2026, 1, 1, 11, 30)),
    ("01 Jan 2026 10:00:00", "day", dt.datetime(2026, 1, 1, 10)),
    ("Dec  9 10:00:00 host", "bsd", dt.datetime(2025, 12, 9, 10)),
    ("03-Jan 10:07 job", "short", dt.datetime(2026, 1, 3, 10, 7)),
    ("[1767225600] alert", "epoch", dt.datetime(2026, 1, 1)),
    ("2026-02-30 10:00:00 then 2026-01-01 10:00:00Z", "iso", dt.datetime(2026, 1, 1, 10)),
    ("Feb 29 10:00:00 leap day", "bsd", dt.datetime(2024, 2, 29, 10)),
    ("2026-01-01 10:00:001", None, None),
])
def test_event_times(spark, tmp_path, line, layout, time):
    got = logs.log_event_times(spark, lines_in(spark, tmp_path, "log_lines", [line]))
    lag = None if time is None else int((SHIPPED - time) / dt.timedelta(milliseconds=1))
    assert values(got, "layout", "event_time", "lag_ms") == [(layout, time, lag)]


def test_sessions_and_scheduled_jobs(spark, tmp_path):
    lines = ["Mar  1 00:00:26 gw sshd[19]: pam_unix(sshd:session): session opened for user eve(uid=0) by (uid=0)", "Mar  1 00:03:48 app CRON: (root) CMD (run (all) now)", "Mar  1 00:03:48 app x: session closed"]
    got = logs.session_cron_logs(spark, lines_in(spark, tmp_path, "log_lines", lines)).orderBy("line_id")
    assert values(got, "kind", "pid", "user", "action", "module", "caller", "command") == [
        ("session", 19, "eve", "opened", "pam_unix", "sshd:session", None), ("cron", None, "root", "CMD", None, None, "run (all) now")]


def test_pattern_folder(spark, tmp_path):
    (tmp_path / "a").write_text("# note\nWORD2 [a-z]+\nlower x\n")
    (tmp_path / "b").write_text("WORD2\t[0-9]+\n")
    assert read_definition_folder(tmp_path) == {"WORD2": "[0-9]+"}
    with pytest.raises(PatternError):
        compile_pattern("%{NOSUCHTOKEN:x}", definitions=read_definition_folder(tmp_path))
    (tmp_path / "t").mkdir()
    lines = ["INFO [shop-api] order ORD-0000ABCD accepted for u-1234567 total=9.50 EUR", "warn [shop] order ORD-0000ABCD accepted for u-1234567 total=9.50"]
    got = logs.pattern_folder_parse(spark, lines_in(spark, tmp_path / "t", "log_lines", lines))
    assert values(got) == [(0, "INFO", "shop-api", "ORD-0000ABCD", "u-1234567", "9.50")]


def orders_in(spark, folder, *rows):
    full = [(i + 1, f"o{i + 1}", *row) for i, row in enumerate(rows)]
    spark.createDataFrame(full, ORDER_SCHEMA).write.parquet(f"{folder}/api_orders.parquet")
    return str(folder)


def test_amount_due_reports_what_the_fallback_would_hide(spark, tmp_path):
    item = ("s", None, "1.005", 1)
    folder = orders_in(spark, tmp_path, ("FR", "True", None, "EUR", [item, None]), ("FR", "yes", "5", "EUR", [("s", None, "x", 1)]), ("FR", None, None, "EUR", None))
    assert values(orders.order_amount_due(spark, folder).orderBy("rec_no")) == [
        (1, Decimal("1.01"), False, "o1 true", []), (2, None, None, None, ["amount_due", "inactive", "label"]), (3, None, None, "o3 ", [])]


def test_sales_keep_groups_of_failures(spark, tmp_path):
    folder = orders_in(spark, tmp_path, ("FR", "true", "1", "EUR", [("s", None, "1.5", 2), ("s", None, None, 3), ("t", None, "1,5", 1), None]))
    run = orders.run_sku_sales(spark, folder)
    assert sorted(values(run.result), key=repr) == sorted([
        ("s", "EUR", 2, 5, Decimal("3.00"), Decimal("1.5000000000")), ("t", "EUR", 0, 0, Decimal("0.00"), None), (None, "EUR", 1, 0, Decimal("0.00"), None)], key=repr)
    assert values(run.rejects, "rec_no", "item_pos") == [(1, 2)]


def test_task_counters(spark, tmp_path):
    item, bad = ("s", None, "1", 1), ("s", None, "x", 1)
    folder = orders_in(spark, tmp_path, ("FR", "true", "1", "EUR", [item, None]), (None, None, "1", "EUR", [bad]), ("FR", "no", "1", "EUR", [item]), ("FR", "true", "1", "EUR", None), ("FR", "true", "1", "EUR", [item]), ("FR", "true", "1", "EUR", [item]))
    scores = [(1, .9), (2, .9), (3, .9), (4, .9), (5, .5), (6, None)]
    spark.createDataFrame(scores, "rec_no long, score double").write.parquet(f"{folder}/order_scores.parquet")
    assert values(aligned.task_run_counters(spark, folder)) == [("select", 6, 1, 2, 4), ("map", 4, 1, 1, 3), ("unnest", 3, 0, 0, 3), ("aggregate", 3, 1, 1, 2)]


def test_orders_beside_the_rest_of_their_account(spark, tmp_path):
    docs = ['{"Account":{"Name":"n","Order":[{"OrderID":5},null]},"k":null}', '{"Account":{"Order":{"OrderID":1}}}', '{"Account":7}', '{"Account":null}', "[1]", "{"]
    spark.createDataFrame(list(enumerate(docs)), "doc_id long, doc string").write.parquet(f"{tmp_path}/account_docs.parquet")
    run = documents.run_account_orders_keep_account(spark, str(tmp_path))
    got = [(*r[:3], json.loads(r[3]), json.loads(r[4])) for r in values(run.result)]
    rest = {"Account": {"Name": "n"}, "k": None}
    assert sorted(got, key=repr) == [(0, 0, "5", {"OrderID": 5}, rest), (0, 1, None, None, rest)]
    assert sorted(values(run.rejects, "doc_id")) == [(1,), (2,), (4,), (5,)]


def test_side_outputs_are_stored(spark):
    one = spark.range(3)
    assert JobResult(one, one.where("id = 1"), one.groupBy().count()).with_side_outputs("side_output_test") is one
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    (run,) = (root / "rowsmith" / "side_output_test").iterdir()
    assert values(spark.read.parquet(str(run / "rejects"))) == [(1,)] and values(spark.read.parquet(str(run / "counters"))) == [(3,)]


def test_counters_are_taken_while_the_result_is_written(spark, tmp_path):
    rows, seen = observed(spark.range(10), processed=F.count("*"), odd=F.count_if(F.col("id") % 2 == 1))
    job = JobResult(rows.where("id > 6"), rows.where("id < 2"), seen=seen)
    assert job.write(str(tmp_path / "out")) == {"processed": 10, "odd": 5}
    assert values(spark.read.parquet(str(tmp_path / "out/counters"))) == [(10, 5)]
    rows, seen = observed(spark.range(4), processed=F.count("*"))
    stored = JobResult(rows.where("id > 1"), seen=seen).with_side_outputs("counted_job_test")
    assert sorted(values(stored)) == [(2,), (3,)] and seen.get == {"processed": 4}
    rows, seen = observed(spark.range(4), processed=F.count("*"))
    assert JobResult(rows, seen=seen).counters() == {"processed": 4}


def test_aggregate_policies_for_unreadable_rows(spark):
    df = spark.createDataFrame([("a", "1", "5"), ("a", "x", "7"), ("b", "2", "1"), ("c", "y", "1")], "k string, m string, n string")
    sums = {"m_sum": (F.sum, to_long("m")), "n_sum": (F.sum, to_long("n")), "rows": F.count("*")}
    assert sorted(values(aggregate(df, ["k"], sums, on_row_error="SKIP"))) == [("a", 1, 5, 2), ("b", 2, 1, 1), ("c", None, None, 1)]
    assert sorted(values(aggregate(df, ["k"], sums, on_row_error="NULL"))) == [("a", None, 12, 2), ("b", 2, 1, 1), ("c", None, 1, 1)]
    with pytest.raises(Exception, match="m_sum: not a whole number: [xy]"):
        aggregate(df, ["k"], sums).collect()
