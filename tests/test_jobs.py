"""Named jobs: brute-force checks of order-dependent logic and runs over odd inputs."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile

import pytest

from rowsmith.errors import RecordError
from rowsmith.plans import aligned, logs, orders
from rowsmith.streaming import jobs as streams

APP = "/var/log/app/orders.log"


def _write_log_table(spark, rows):
    folder = tempfile.mkdtemp(prefix="loglines-")
    schema = "line_id bigint, host string, path string, line_no bigint, shipped_at timestamp, line string"
    t = dt.datetime(2026, 3, 1)
    spark.createDataFrame([(i, h, p, n, t, line) for i, h, p, n, line in rows], schema).write.parquet(
        os.path.join(folder, "log_lines.parquet"))
    return folder


def _brute_force_traces(rows):
    head_re = re.compile(logs.APP_LAYOUT.replace("(?<", "(?P<"))
    seen, by_host = set(), {}
    for i, h, p, n, line in rows:
        if p != APP or i in seen:
            continue
        seen.add(i)
        by_host.setdefault(h, []).append((n, line))
    json_string = re.compile(r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"')

    def decoded(line):
        return json.loads(line) if json_string.fullmatch(line) else line

    out = []
    for h, lines in by_host.items():
        current = None
        for n, line in sorted(lines):
            m = head_re.search(decoded(line))
            if m:
                if current and current[3] in ("ERROR", "FATAL"):
                    out.append(current)
                current = [h, n, m.group("logdate"), m.group("loglevel"), m.group("message") or None, []]
            elif current:
                current[5].append(line)
        if current and current[3] in ("ERROR", "FATAL"):
            out.append(current)
    return sorted((h, n, d, lv, msg, "\n".join(t) if t else None, len(t)) for h, n, d, lv, msg, t in out)


def test_traces_attach_to_nearest_head_across_blocks(spark):
    # made-up application log lines for the test
    rows = [
        (1, "h1", APP, 1, "\tat orphan.Before(First.java:1)"),
        (2, "h1", APP, 2, "2026-03-01T00:00:01Z ERROR [x] boom"),
        (3, "h1", APP, 3, "java.lang.IllegalStateException: bad"),
        (3, "h1", APP, 3, "java.lang.IllegalStateException: bad"),
        (4, "h1", APP, 9, "\tat a.B.c(B.java:9)"),
        (5, "h1", APP, 12, "2026-03-01T00:00:02Z INFO [x] fine"),
        (6, "h1", APP, 13, "\tat not.Attached(ToError.java:1)"),
        (7, "h1", APP, 20, '"2026-03-01T00:00:03Z FATAL [x] quoted"'),
        (8, "h1", APP, 30, ""),
        (9, "h2", APP, 5, "2026-03-01T00:00:04Z ERROR no trace"),
        (10, "h2", APP, 6, "2026-03-01T00:00:05Z  ERROR two spaces"),
        (11, "h2", "/other", 7, "\tat other.Path(X.java:1)"),
    ]
    folder = _write_log_table(spark, rows)
    got = sorted(tuple(r) for r in logs.error_events_with_traces(spark, folder, block=4).collect())
    assert got == _brute_force_traces(rows)
    assert got[0][5] == "java.lang.IllegalStateException: bad\n\tat a.B.c(B.java:9)"


def test_strict_cast_names_the_smallest_failing_record(spark, sf, tmp_path):
    rows = spark.read.parquet(os.path.join(sf, "api_orders.parquet")).select("rec_no", "total", "createdAt", "active").collect()
    num = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
    iso = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})")

    def real_instant(s):
        try:
            dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
            return True
        except ValueError:
            return False

    bad = [r.rec_no for r in rows if (r.total is not None and not num.fullmatch(r.total))
           or (r.createdAt is not None and not (iso.fullmatch(r.createdAt) and real_instant(r.createdAt)))
           or (r.active is not None and r.active.lower() not in ("true", "false"))]
    # the raw feed in place of the settled one
    spark.read.parquet(os.path.join(sf, "api_orders.parquet")).write.parquet(str(tmp_path / "settled_orders.parquet"))
    with pytest.raises(RecordError, match=f"record {min(bad)} failed"):
        orders.strict_order_cast(spark, str(tmp_path))


def test_strict_cast_loads_a_clean_feed_whole(spark, sf):
    assert orders.strict_order_cast(spark, sf).count() == spark.read.parquet(os.path.join(sf, "settled_orders.parquet")).count()


def test_three_feeds_merge_by_position_and_the_last_one_wins(spark, sf):
    merged = aligned.zip_three_feeds(spark, sf)
    last = spark.read.parquet(os.path.join(sf, "order_rescores.parquet"))
    assert len(merged.columns) == 17 and merged.count() == last.count()
    assert merged.select(*last.columns).exceptAll(last).count() == 0


def test_streamed_and_batch_normalisation_agree(spark, sf):
    batch = sorted(tuple(r) for r in orders.normalize_orders(spark, sf).collect())
    streamed = sorted(tuple(r) for r in streams.order_feed_stream_normalize(spark, sf).collect())
    assert streamed == batch


def test_stage_round_trip_is_exact(spark, sf):
    src = spark.read.parquet(os.path.join(sf, "api_orders.parquet"))
    back = orders.stage_orders_binary(spark, sf)
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_exported_lines_parse_back_to_the_records(spark, sf):
    src = {r.rec_no: r.asDict(recursive=True) for r in spark.read.parquet(os.path.join(sf, "api_orders.parquet")).collect()}
    for row in orders.export_orders_jsonl(spark, sf).collect():
        rec = json.loads(row.line)
        assert all(v is not None for v in rec.values())
        expect = {k: v for k, v in src[row.rec_no].items() if v is not None}
        assert rec == expect


def test_feed_quality_counts_match_brute_force(spark, sf):
    rows = spark.read.parquet(os.path.join(sf, "api_orders.parquet")).select("feed_file", "order_ref", "rec_no", "active").collect()
    first = {}
    for r in sorted(rows, key=lambda r: r.rec_no):
        if r.order_ref is not None:
            first.setdefault(r.order_ref, r.rec_no)
    expect = {}
    for r in rows:
        e = expect.setdefault(r.feed_file, [0, 0, 0])
        e[0] += 1
        e[1] += r.active is not None and r.active.lower() not in ("true", "false")
        e[2] += r.order_ref is not None and first[r.order_ref] < r.rec_no
    got = {r.feed_file: [r.records, r.bad_active, r.replayed_refs] for r in orders.order_feed_quality(spark, sf).collect()}
    assert got == expect


def test_census_counts_copies_once(spark, sf):
    rows = spark.read.parquet(os.path.join(sf, "log_lines.parquet")).select("host", "path", "line_id", "line").collect()
    expect = {}
    for r in rows:
        e = expect.setdefault((r.host, r.path), [0, set(), 0])
        e[0] += 1
        e[1].add(r.line_id)
        e[2] += r.line == ""
    got = {(r.host, r.path): (r.lines, r.redelivered, r.empty) for r in logs.log_shipping_census(spark, sf).collect()}
    assert got == {k: (v[0], v[0] - len(v[1]), v[2]) for k, v in expect.items()}


def _physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALIGNED_JOBS = [aligned.enrich_orders_with_scores, aligned.merge_order_score_feeds, aligned.zip_orders_scores_left,
                aligned.zip_conflict_skip, aligned.select_scores_keep_inputs, aligned.select_truncated_scores]


@pytest.mark.parametrize("job", ALIGNED_JOBS, ids=[j.__name__ for j in ALIGNED_JOBS])
def test_alignment_uses_no_window(spark, sf, job):
    plan = _physical_plan(job(spark, sf))
    assert "Window" not in plan
    assert "SinglePartition" not in plan


def test_timestamps_do_not_depend_on_the_session_time_zone(spark, sf):
    from pyspark.sql import functions as F

    jobs = [(logs.database_logs, "logged_at"), (logs.web_access_logs, "requested_at"), (orders.cast_order_fields, "created_ts")]
    before = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for tz in ["UTC", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            seen.append([sorted((r.u is None, r.u or 0) for r in fn(spark, sf).select(F.unix_micros(col).alias("u")).collect())
                         for fn, col in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0] == seen[1]


def test_command_line_runner_writes_result_and_rejects(spark, sf, capsys):
    from rowsmith.__main__ import main

    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["orders.run_customer_country_totals", sf, out]) == 0
    assert spark.read.parquet(os.path.join(out, "result")).count() == orders.customer_country_totals(spark, sf).count()
    assert spark.read.parquet(os.path.join(out, "rejects")).count() > 0
    with pytest.raises(SystemExit):
        main(["nope.missing", sf, out])


def test_item_text_parses_back_to_the_items(spark, sf):
    src = {r.rec_no: r for r in spark.read.parquet(os.path.join(sf, "api_orders.parquet")).collect()}
    for r in orders.stringify_items(spark, sf).collect():
        items = src[r.rec_no]["items"]
        if items is None:
            assert r.items_text is None
            continue
        assert json.loads(r.items_text) == [None if i is None else i.asDict() for i in items]
        first = items[0]["quantity"] if items and items[0] is not None else None
        assert r.first_quantity_text == (None if first is None else str(first))


def _java_dot(regex: str) -> str:
    """The same regex for Python's re, with '.' excluding every line terminator Java's '.' excludes."""
    out, i, in_class = [], 0, False
    while i < len(regex):
        ch = regex[i]
        if ch == "\\":
            out.append(regex[i:i + 2])
            i += 2
            continue
        if in_class:
            in_class = ch != "]"
        elif ch == "[":
            in_class = True
        elif ch == ".":
            ch = "[^\\n\\r\\x85\\u2028\\u2029]"
        out.append(ch)
        i += 1
    return "".join(out)


def test_all_token_captures_match_a_plain_regex_search(spark, sf):
    from rowsmith.functions.patterns import compile_pattern

    cp = compile_pattern(logs.CATALOGUE_SYSLOG, named_only=False)
    rx = re.compile(_java_dot(cp.regex))
    names = cp.names()
    expected = []
    for r in spark.read.parquet(os.path.join(sf, "log_lines.parquet")).select("line_id", "line").collect():
        m = rx.search(r.line)
        if not m:
            continue
        row = {}
        for n in names:
            vals = [m.group(f.group) for f in cp.fields if f.name == n]
            row[n] = next((v for v in vals if v), None)
        if any(v is not None for v in row.values()):
            expected.append((r.line_id, tuple(row[n] for n in names)))
    got = [(r.line_id, tuple(r[n] for n in names)) for r in logs.all_token_captures(spark, sf).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
