"""Operators: log patterns, positional alignment, policies, keyed merge, streaming restarts."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from rowsmith.errors import Policy, RecordError
from rowsmith.functions import casts
from rowsmith.functions.patterns import PatternError, compile_pattern
from rowsmith.operators import align, records
from rowsmith.operators import logs as lp
from rowsmith.sources.tables import merge_latest, read_latest, snapshots
from rowsmith.streaming import jobs as streams


# --- log patterns -----------------------------------------------------------------

def test_custom_tokens_override_and_unknown_tokens_fail():
    cp = compile_pattern("%{ID:ref} %{INT:n:int}", definitions={"ID": r"X-[0-9]+", "INT": r"[0-9]{2}"})
    assert [f.name for f in cp.fields] == ["ref", "n"] and cp.fields[1].type == "int"
    assert "[0-9]{2}" in cp.regex
    with pytest.raises(PatternError):
        compile_pattern("%{NOPE:x}")
    with pytest.raises(PatternError):
        compile_pattern("%{A}", definitions={"A": "%{B}", "B": "%{A}"})


def test_parse_lines_is_exact_on_lines_holding_the_packing_delimiter(spark):
    # made-up lines; the second holds a control byte that the one-pass packing uses internally
    rows = [(1, "user=alice id=7"), (2, "user=bo\u0001b id=8"), (3, "no match"), (4, "user= id=9")]
    df = spark.createDataFrame(rows, "k int, line string")
    out = lp.parse_lines(df, "line", r"user=(?<user>\S*) id=%{INT:id:int}", keep=("k",), keep_empty=True)
    got = sorted((r.k, r.user, r.id) for r in out.collect())
    assert got == [(1, "alice", 7), (2, "bo\u0001b", 8), (4, "", 9)]


def test_empty_captures_dropped_unless_kept(spark):
    df = spark.createDataFrame([(1, "a= b=2")], "k int, line string")
    pat = r"a=(?<a>\S*) b=(?<b>\S*)"
    dropped = lp.parse_lines(df, "line", pat, keep=("k",)).collect()[0]
    kept = lp.parse_lines(df, "line", pat, keep=("k",), keep_empty=True).collect()[0]
    assert (dropped.a, dropped.b) == (None, "2") and (kept.a, kept.b) == ("", "2")


def test_first_match_and_merge(spark):
    df = spark.createDataFrame([(1, "x=1 y=2"), (2, "y=3"), (3, "none")], "k int, line string")
    first = lp.first_match(df, "line", [r"x=(?<v>[0-9])", r"y=(?<v>[0-9])"], labels=["x", "y"], keep=("k",))
    assert sorted((r.k, r.format, r.v) for r in first.collect()) == [(1, "x", "1"), (2, "y", "3")]
    merged = lp.merge_matches(df, "line", [r"x=(?<v>[0-9])", r"y=(?<v>[0-9])", r"x=(?<w>[0-9])"], keep=("k",))
    assert sorted((r.k, r.v, r.w) for r in merged.collect()) == [(1, "2", "1"), (2, "3", None)]


def test_merged_patterns_keep_their_own_anchors_types_and_back_references(spark):
    lines = [(1, "n=7 aa x"), (2, "7 bb n=x"), (3, "n=5\nend"), (4, ""), (5, None), (6, "n=8\u0001 cc")]  # made up
    df = spark.createDataFrame(lines, "k int, line string")
    merged = lp.merge_matches(df, "line", ["^n=%{INT:n:int}", r"(?<pair>(?<one>[a-z])\2)", r"(?<last>x|end)$"], keep=("k",))
    assert merged.columns == ["k", "n", "pair", "one", "last"] and merged.schema["n"].dataType.typeName() == "integer"
    assert sorted(map(tuple, merged.collect())) == [(1, 7, "aa", "a", "x"), (2, None, "bb", "b", "x"), (3, 5, None, None, "end"), (6, 8, "cc", "c", None)]


def test_unnamed_tokens_are_emitted_on_request(spark):
    df = spark.createDataFrame([(1, "Mar  1 00:06:31 app-01 sshd[15]: hello")], "k int, line string")
    cp = compile_pattern("%{SYSLOGTIMESTAMP:ts} %{SYSLOGHOST:host} %{SYSLOGPROG}: %{GREEDYDATA:msg}", named_only=False)
    row = lp.parse_lines(df, "line", cp, keep=("k",)).collect()[0].asDict()
    assert row["ts"] == "Mar  1 00:06:31" and row["MONTH"] == "Mar" and row["HOUR"] == "00"
    assert row["program"] == "sshd" and row["pid"] == "15" and row["msg"] == "hello"


# --- positional alignment -------------------------------------------------------------

@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbering_matches_a_sort(spark, partitions):
    rnd = random.Random(7)
    keys = rnd.sample(range(10, 100000), 600)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k bigint, v string").repartition(partitions)
    numbered = align.number_rows(df, "k", partitions=partitions)
    got = sorted((r.k, r[align.POS]) for r in numbered.frame.collect())
    assert numbered.count == 600
    assert got == [(k, i) for i, k in enumerate(sorted(keys))]


def test_dense_keys_take_the_fast_path(spark):
    df = spark.createDataFrame([(k,) for k in range(5, 15)], "k bigint")
    numbered = align.number_rows(df, "k")
    assert "Checkpoint" not in numbered.frame._jdf.queryExecution().toString()
    assert sorted(r[align.POS] for r in numbered.frame.collect()) == list(range(10))


@pytest.mark.parametrize("files", [1, 7])
def test_rows_without_a_key_align_in_the_order_of_their_files(spark, tmp_path, files):
    rows = spark.range(1000).select(F.col("id").alias("k"), F.concat(F.lit("v"), F.col("id")).alias("v"))
    for side in "ab":
        rows.repartitionByRange(files, "k").sortWithinPartitions("k").write.parquet(str(tmp_path / side))
    a, b = (spark.read.parquet(str(tmp_path / side)) for side in "ab")
    b = b.withColumnRenamed("v", "w")
    by_key = align.zip_rows([a, b], ["k", "k"], on_conflict="LEFT", unique_keys=True)
    by_file = align.zip_rows([a.select("v"), b.select("w", "k")], [None, None])
    assert sorted((r.k, r.v, r.w) for r in by_file.collect()) == sorted((r.k, r.v, r.w) for r in by_key.collect())
    # filtered rows close ranks
    odd, _ = align.align_structs([a.where("k % 2 = 1"), b.where("k < 500")], [None, None])
    assert sorted((r["$1"].k, r["$2"].k) for r in odd.collect()) == [(2 * i + 1, i) for i in range(500)]
    empty = align.zip_rows([a.where("k < 0").select("v"), b.where("k < 0").select("w")], [None, None])
    assert empty.columns == ["v", "w"] and empty.count() == 0


def test_part_files_follow_each_other_by_number(spark, tmp_path):
    for name in ("part-99999-x", "part-100000-x", "part-00002-x"):
        spark.createDataFrame([(name,)], "name string").coalesce(1).write.parquet(str(tmp_path / name))
        next((tmp_path / name).glob("part-*")).rename(tmp_path / f"{name}.parquet")
    read = spark.read.parquet(*(str(tmp_path / f"{n}.parquet") for n in ("part-99999-x", "part-100000-x", "part-00002-x")))
    got = sorted((r[align.POS], r["name"]) for r in align.number_rows(read, None).frame.collect())
    assert got == [(0, "part-00002-x"), (1, "part-99999-x"), (2, "part-100000-x")]


def test_zip_policies_and_length_check(spark):
    a = spark.createDataFrame([(1, "a", None), (2, "b", "x")], "k bigint, n string, s string")
    b = spark.createDataFrame([(10, "B", None), (30, None, "y")], "k bigint, n string, t string")
    right = align.zip_rows([a, b], ["k", "k"], on_conflict="RIGHT")
    assert sorted(tuple(r) for r in right.collect()) == [(10, "B", None, None), (30, None, "x", "y")]
    left = align.zip_rows([a, b], ["k", "k"], on_conflict="LEFT")
    assert sorted(tuple(r) for r in left.collect()) == [(1, "a", None, None), (2, "b", "x", "y")]
    with pytest.raises(RecordError):
        align.zip_rows([a, b], ["k", "k"], on_conflict="FAIL")
    short = b.where("k = 10")
    with pytest.raises(RecordError):
        align.zip_rows([a, short], ["k", "k"], on_conflict="RIGHT")
    aligned, counts = align.align_structs([a, short], ["k", "k"], on_mismatch="SKIP")
    assert counts == [2, 1] and aligned.count() == 1


# --- policies -----------------------------------------------------------------------

def test_filter_policies_and_counters(spark):
    df = spark.createDataFrame([(1, "true"), (2, "false"), (3, "yes"), (4, None)], "k int, a string")
    pred = casts.to_boolean("a")
    keep = records.filter_rows(df, pred, Policy.KEEP)
    assert sorted(r.k for r in records.kept(keep, Policy.KEEP).collect()) == [1, 3, 4]
    assert records.filter_counters(keep, Policy.KEEP).first().asDict() == {"processed": 4, "passed": 3, "dropped": 1, "failed": 2}
    skip = records.filter_rows(df, pred, Policy.SKIP)
    assert sorted(r.k for r in records.kept(skip, Policy.SKIP).collect()) == [1]
    with pytest.raises(Exception):
        records.kept(records.filter_rows(df, pred, Policy.FAIL), Policy.FAIL).collect()


def test_map_policies(spark):
    df = spark.createDataFrame([(1, "2.5"), (2, "x")], "k int, t string")
    fields = {"t": casts.to_decimal("t")}
    nulled = records.map_fields(df, fields, keep=["k"], on_error=Policy.NULL)
    assert sorted((r.k, r.t is None) for r in nulled.collect()) == [(1, False), (2, True)]
    assert [tuple(r) for r in records.map_fields(df, fields, keep=["k"], on_error=Policy.SKIP).collect()] == [(1, 2.5)]
    mapped = records.map_checked(df, fields, keep=["k"])
    assert [r.k for r in records.apply_policy(mapped, Policy.SKIP).collect()] == [1]
    assert [(r.k, r.field) for r in records.rejects(mapped, ["k"]).collect()] == [(2, "t")]
    with pytest.raises(Exception):
        records.map_fields(df, fields, keep=["k"]).collect()


# --- keyed merge and streaming -------------------------------------------------------------

def test_merge_is_the_same_in_one_batch_or_many(spark):
    rows = [(1, "a", 1), (1, "b", 3), (2, "c", 2), (1, "d", 2), (2, "e", 2), (3, None, 1)]
    df = spark.createDataFrame(rows, "id int, v string, t int")
    base = tempfile.mkdtemp(prefix="merge-")
    whole = merge_latest(spark, os.path.join(base, "one"), df, ["id"], ["t", "v"])
    many = os.path.join(base, "many")
    for t in [3, 1, 2]:
        merge_latest(spark, many, df.where(F.col("t") == t), ["id"], ["t", "v"])
    expect = sorted(tuple(r) for r in whole.collect())
    assert expect == [(1, "b", 3), (2, "e", 2), (3, None, 1)]
    assert sorted(tuple(r) for r in read_latest(spark, many).collect()) == expect
    newer = spark.createDataFrame([(1, "z", 9)], df.schema)
    expect[0] = (1, "z", 9)
    for _ in range(2):  # the first batch of a new stream is merged, its replay is not
        assert merge_latest(spark, many, newer, ["id"], ["t", "v"], batch=("s", 0)).count() == 3
    assert len(snapshots(spark, many)) == 4
    assert sorted(tuple(r) for r in read_latest(spark, many).collect()) == expect


def test_event_stream_restart_neither_loses_nor_repeats(spark, sf):
    base = tempfile.mkdtemp(prefix="stream-")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    streams.start_event_batch_stream(spark, sf, out, ckpt).awaitTermination()
    first = spark.read.parquet(out).count()
    streams.start_event_batch_stream(spark, sf, out, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == first
    expected = spark.read.parquet(os.path.join(sf, "event_batches.parquet")).select(F.sum(F.size(F.coalesce("batch", F.array())))).first()[0]
    assert first == expected


# --- presets, arithmetic, record readers ----------------------------------------------------

def test_named_layouts_parse_their_own_lines(spark):
    from rowsmith.plans.logs import parse_format

    # made-up log lines for the test
    lines = {
        "apache_error": "[Wed Oct 11 14:32:52.123 2026] [core:error] [pid 35708:tid 4328] [client 10.0.0.1:50102] AH00124: boom",
        "haproxy_tcp": "Mar  1 00:00:01 lb-1 haproxy[12]: 10.0.0.2:4000 [01/Mar/2026:00:00:01.123] db-in db/pg1 1/2/300 4096 -- 1/1/1/1/0 0/0",
        "s3_access": 'abc bucket [06/Feb/2026:00:00:38 +0000] 192.0.2.3 arn:x 3E57 REST.GET.OBJECT photo.jpg "GET /bucket/photo.jpg HTTP/1.1" 200 - 113 113 7 6 "-" "curl/8"',
        "cloudfront": "2026-03-01\t00:00:01\tFRA2\t1024\t192.0.2.10\tGET\td1.example.net\t/index.html\t200\t-\tcurl/8\t-",
        "cron": "Mar  1 00:07:49 app-13 CRON[36624]: (root) CMD (run-parts /etc/cron.hourly)",
        "pam_session": "Mar  1 00:06:31 app-01 sshd[15171]: pam_unix(sshd:session): session opened for user deploy by (uid=0)",
    }
    df = spark.createDataFrame([(k, v) for k, v in lines.items()], "k string, line string")
    checks = {
        "apache_error": ("loglevel", "error"), "haproxy_tcp": ("total_ms", "300"), "s3_access": ("operation", "REST.GET.OBJECT"),
        "cloudfront": ("uri_stem", "/index.html"), "cron": ("command", "run-parts /etc/cron.hourly"), "pam_session": ("pam_user", "deploy"),
    }
    for layout, (fld, expected) in checks.items():
        rows = parse_format(df.where(F.col("k") == layout), "line", layout).collect()
        assert len(rows) == 1 and rows[0][fld] == expected, layout


def test_record_arithmetic(spark):
    from rowsmith.functions import arith

    df = spark.createDataFrame([("1", "3"), ("2.5", "0"), ("x", "1"), (None, "2")], "a string, b string")
    q = arith.divide("a", "b")
    s = arith.add("a", "b")
    got = [(r.q, r.s, r.e) for r in df.select(q.value.alias("q"), s.value.alias("s"), q.error.isNotNull().alias("e")).collect()]
    assert [(None if g[0] is None else str(g[0]), None if g[1] is None else float(g[1]), g[2]) for g in got] == [
        ("0.3333333333", 4.0, False), (None, 2.5, False), (None, None, True), (None, None, False)]


def test_typed_capture_that_does_not_convert_fails(spark):
    df = spark.createDataFrame([(1, "n=abc")], "k int, line string")
    with pytest.raises(Exception):
        lp.parse_lines(df, "line", r"n=%{WORD:n:int}", keep=("k",)).collect()
    lenient = lp.parse_column(df, "line", compile_pattern(r"n=%{WORD:n:int}"), "c", strict=False)
    assert lenient.collect()[0].c.n is None


def test_order_stream_restart_and_rejects(spark, sf):
    base = tempfile.mkdtemp(prefix="orders-stream-")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    for _ in range(2):
        for q in streams.start_order_feed_stream(spark, sf, out, ckpt):
            q.awaitTermination()
    typed = spark.read.parquet(os.path.join(out, "orders"))
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert typed.count() == typed.select("rec_no").distinct().count()
    total = spark.read.parquet(os.path.join(sf, "api_orders.parquet")).count()
    assert typed.count() + rejects.select("rec_no").distinct().count() == total


def test_stream_reads_a_table_stored_as_a_folder_of_parts(spark, sf):
    base = tempfile.mkdtemp(prefix="folder-table-")
    src = spark.read.parquet(os.path.join(sf, "event_batches.parquet"))
    src.repartition(3).write.parquet(os.path.join(base, "tables", "event_batches.parquet"))
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    streams.start_event_batch_stream(spark, os.path.join(base, "tables"), out, ckpt).awaitTermination()
    expected = src.select(F.sum(F.size(F.coalesce("batch", F.array())))).first()[0]
    assert spark.read.parquet(out).count() == expected


def test_zeek_records_split_known_log_types(spark):
    from rowsmith.plans.logs import zeek_records

    # made-up Zeek lines for the test
    dns = "\t".join(["1772323971.9", "Cx1", "10.0.0.1", "5353", "10.0.0.53", "53", "udp", "4242", "0.01", "shop.example",
                     "1", "C_INTERNET", "1", "A", "0", "NOERROR", "F", "F", "T", "T", "0", "10.0.0.9", "60.0", "F"])
    df = spark.createDataFrame([(1, dns), (2, "#fields\tts"), (3, "short\tline")], "k int, line string")
    rows = zeek_records(df, "line", "dns", keep=("k",)).collect()
    assert [(r.k, r.query, r.rcode_name, r.answers) for r in rows] == [(1, "shop.example", "NOERROR", "10.0.0.9")]


def test_aggregate_names_keys_by_path_and_applies_result_cast_policy(spark):
    df = spark.createDataFrame(
        [(("u1", "Ann"), "10.00"), (("u1", "Ann"), "5.00"), (("u2", "Bo"), "7.00"), (None, "2.50")],
        "user struct<id:string,name:string>, amount string")
    out = records.aggregate(df, ["user.id"], {"total": records.exact_sum(casts.to_decimal("amount").value),
                                              "n": F.count(F.lit(1))})
    assert out.columns == ["user.id", "total", "n"]
    got = sorted(((r["user.id"], float(r["total"]), r["n"]) for r in out.collect()), key=repr)
    assert got == [("u1", 15.0, 2), ("u2", 7.0, 1), (None, 2.5, 1)]
    whole = {"total": lambda c: casts.to_long(c.cast("string"))}
    skipped = records.aggregate(df, ["user.id"], {"total": records.exact_sum(casts.to_decimal("amount").value)},
                                result_casts=whole, on_error=Policy.SKIP)
    assert sorted(r["user.id"] for r in skipped.collect()) == ["u1", "u2"]
    nulled = records.aggregate(df, ["user.id"], {"total": records.exact_sum(casts.to_decimal("amount").value)},
                               result_casts=whole, on_error=Policy.NULL)
    assert sorted(((r["user.id"], r["total"]) for r in nulled.collect()), key=repr) == [("u1", 15), ("u2", 7), (None, None)]


def test_document_transforms_drop_no_match_and_explode(spark):
    from rowsmith.functions import documents as doc
    from rowsmith.operators import documents as ops

    # made-up documents for the test
    docs = ['{"products": [{"title": "a", "price": 1.5}, {"title": "b", "price": 2}]}', '{"products": []}',
            '{"other": 1}', 'not json']
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "k int, doc string")

    def titles(v):
        return F.transform(doc.as_list(doc.get(v, "products")), lambda p: doc.render_text(doc.get(p, "title")))

    rows = ops.transform_items(df, "doc", titles, into="title", keep=("k",)).collect()
    assert sorted((r.k, r.title) for r in rows) == [(0, "a"), (0, "b")]
    whole = ops.transform_items(df, "doc", titles, into="titles", explode=False, keep=("k",)).collect()
    assert [(r.k, r.titles) for r in whole] == [(0, ["a", "b"])]
    total = ops.transform_value(df, "doc", lambda v: F.aggregate(
        doc.as_list(doc.get(v, "products")), F.lit(0.0), lambda acc, p: acc + doc.number_as_double(doc.get(p, "price"))), "total")
    assert sorted((r.k, r.total) for r in total.collect()) == [(0, 3.5), (1, 0.0), (2, None), (3, None)]


def test_numbering_without_the_uniqueness_promise_handles_ties(spark):
    df = spark.createDataFrame([(k,) for k in [1, 1, 3, 4]], "k bigint")
    numbered = align.number_rows(df, "k", assume_unique=False)
    assert sorted(r[align.POS] for r in numbered.frame.collect()) == [0, 1, 2, 3]


def test_variant_unnest_and_sparse_zip(spark):
    from rowsmith.functions import documents as doc

    # made-up loosely typed records for the test
    a = spark.createDataFrame([(1, '{"id": "a", "items": [1, 2]}'), (2, '{"id": "b", "items": {"x": 1}}'), (3, '{"id": "c"}')],
                              "k bigint, t string").select("k", doc.parse("t").alias("record"))
    b = spark.createDataFrame([(7, '{"score": 1}'), (8, '{"id": "B"}'), (9, '{}')], "k bigint, t string").select(
        "k", doc.parse("t").alias("record"))
    items = a.select("k", F.try_variant_get("record", "$.items", "variant").alias("items"))
    nulled = records.unnest(items, "items", "item", position="pos", on_error=Policy.NULL).collect()
    assert sorted((r.k, r.item is None) for r in nulled) == [(1, False), (1, False), (2, True)]
    skipped = records.unnest(items, "items", "item", on_error=Policy.SKIP).collect()
    assert sorted(r.k for r in skipped) == [1, 1]

    def ids(df):
        return sorted(((r[align.POS], r.i, r.s) for r in df.select(
            align.POS, F.try_variant_get("record", "$.id", "string").alias("i"),
            F.try_variant_get("record", "$.score", "int").alias("s")).collect()), key=repr)

    assert ids(align.zip_records([a, b], ["k", "k"], on_conflict="RIGHT")) == [(0, "a", 1), (1, "B", None), (2, "c", None)]
    assert ids(align.zip_records([a, b], ["k", "k"], on_conflict="LEFT")) == [(0, "a", 1), (1, "b", None), (2, "c", None)]
    assert ids(align.zip_records([a, b], ["k", "k"], on_conflict="SKIP")) == [(0, "a", 1), (2, "c", None)]
    with pytest.raises(Exception):
        align.zip_records([a, b], ["k", "k"]).collect()


def test_duration_captures_and_pattern_files(spark):
    import datetime as dt

    from rowsmith.functions.patterns import read_definitions

    defs = read_definitions("# token file made up for the test\nJOBID [0-9]+\n\nDUR P\\S+\n")
    assert defs == {"JOBID": "[0-9]+", "DUR": "P\\S+"}
    df = spark.createDataFrame([(1, "job 7 took PT1H2M3.5S"), (2, "job 8 took P1D")], "k int, line string")
    out = lp.parse_lines(df, "line", "job %{JOBID:job:int} took %{DUR:took:duration}", definitions=defs, keep=("k",))
    got = sorted((r.k, r.job, r.took) for r in out.collect())
    assert got == [(1, 7, dt.timedelta(hours=1, minutes=2, seconds=3.5)), (2, 8, dt.timedelta(days=1))]


def test_generic_parse_stream_keeps_every_row(spark, sf):
    base = tempfile.mkdtemp(prefix="parse-stream-")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    streams.start_parse_stream(spark, sf, "log_lines", "line", "apache_combined", out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == spark.read.parquet(os.path.join(sf, "log_lines.parquet")).count()
    assert got.where(F.col("parsed").isNotNull()).count() > 0
