"""Hand-made rows with hand-written results for cases where data could get lost or change silently."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowsmith.functions import arith, casts, documents
from rowsmith.functions.patterns import compile_pattern
from rowsmith.operators import align
from rowsmith.plans import logs


def test_repeated_order_keys_lose_no_row(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c")], "k int, left string")
    right = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "k int, right string")
    rows = align.zip_rows([left, right], ["k", "k"], on_conflict="RIGHT").collect()
    assert sorted(r.left for r in rows) == ["a", "b", "c"] and sorted(r.right for r in rows) == ["x", "y", "z"]


def test_select_never_projects_what_its_predicate_rules_out(spark):
    rows = spark.createDataFrame([(1, "5"), (2, "bad"), (3, "7")], "k int, v string")
    for policy in ("FAIL", "KEEP"):
        got = align.select_rows([rows], ["k"], where=lambda s: s[0]["k"] != 2, fields={"n": lambda s: casts.to_long(s[0]["v"])}, on_error=policy)
        assert sorted(r.n for r in got.collect()) == [5, 7]


def test_select_takes_shared_names_from_the_later_kept_input(spark):
    one = spark.createDataFrame([(1, "a")], "k int, v string")
    two = spark.createDataFrame([(1, "b")], "k int, v string")
    got = align.select_rows([one, two], ["k", "k"], fields={"n": lambda s: s[0]["k"]}, keep_inputs=[1, 2], on_error="KEEP")
    assert [(r.n, r.k, r.v) for r in got.collect()] == [(1, 1, "b")]


def test_json_text_must_be_one_whole_value(spark):
    texts = ['{"a":1}', ' {"a":1} \n', '{"a":1} xyz', "12 13", "1,2", "", "null", "[1,2]", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", F.to_json(documents.parse("t")).alias("v"))
    assert {r.i: r.v for r in got.collect()} == {0: '{"a":1}', 1: '{"a":1}', 2: None, 3: None, 4: None, 5: None, 6: "null", 7: "[1,2]", 8: None}


@pytest.mark.parametrize("a,b,want", [("0.0000001", "1", "0.0000001"), ("1.2345499996", "1", "1.2345499996"), ("-2.5", "0.3", "-0.75"), ("-1.00001", "-1.00001", "1.0000200001"), ("123456789012", "1000", "123456789012000")])
def test_products_keep_ten_places(spark, a, b, want):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(arith.multiply("a", "b").value.alias("v")).first()
    assert row.v == Decimal(want)


TOKENS = {
    "IP": (["2001:db8::ff00:42:8329", "::1", "::", "1:2:3:4:5:6:7:8", "fe80::", "::ffff:10.0.0.1", "192.0.2.255"], ["256.1.1.1", "1:2:3", "12345::"]),
    "MAC": (["00:1a:2B:3c:4d:5e", "00-1A-2B-3C-4D-5E", "001a.2b3c.4d5e"], ["00:1a:2b", "00:1a-2b:3c:4d:5e"]),
    "UUID": (["123e4567-e89b-12d3-a456-426614174000"], ["123e4567-e89b-12d3-a456"]),
    "URN": (["urn:isbn:0451450523", "urn:example:a/b%20c"], ["urn:x", "isbn:045"]),
    "HOSTNAME": (["a.example.com", "x-1", "host."], ["-a", "a_b"]),
    "URI": (["http://a.example/b/c?d=e#f", "ftp://user@[2001:db8::7]:21/x"], ["a.example/b", "http//x"]),
    "WINPATH": ([r"C:\Program Files\x.exe", r"\\server\share\f.txt"], ["/usr/bin", "C:"]),
    "MONTHDAY": (["1", "09", "31"], ["0", "32"]),
    "SECOND": (["00", "59.125", "60", "7", "01,5"], ["61", "5:3", "."]),
    "DATESTAMP": (["31/12/2026, 10:00:01", "12/31/2026 9:05 PM", "31.12.26 23:59"], ["2026 10:00"]),
    "DATESTAMP_RFC822": (["Mon, 02 Mar 26 10:00:01 GMT", "2 Mar 26 1000 Z", "2 Mar 26 10:00 -0500"], ["Mon Mar 02 26 10:00:01 GMT", "2 Mar 2026 10:00 J"]),
    "DATESTAMP_RFC2822": (["Mon, 2 Mar 2026 10:00:01 +0100", "2 Mar 2026 10:00 GMT"], ["2 Mar 2026", "2 Mar 26 10:00 +0100"]),
    "DATESTAMP_OTHER": (["Mon Mar  2 10:00:01 UTC 2026", "Tue Dec 31 23:59:60 CEST 2026"], ["Mon Mar 2 2026 10:00:01 UTC"]),
    "DATE_EU": (["31.12.2026", "1/2/26", "31-12-2026"], ["2026.12.31", "31.12/2026"]),
    "TIMESTAMP_ISO8601": (["2026-03-01T10:00:01.5Z", "2026-03-01 10:00+01:00", "2026-03-01T100001+0100"], ["2026/03/01", "2026-13-01T10:00Z", "2026-03-01T24:00"]),
    "PROG": (["systemd-logind", "postfix/smtpd", "app::worker"], ["a b", "cron[", "[12]", ":"]),
    "LOGLEVEL": (["WARN", "Warning", "info", "ERR"], ["loud"]),
}


@pytest.mark.parametrize("token", sorted(TOKENS))
def test_tokens_match_their_examples_whole(spark, token):
    whole = rf"\A(?:{compile_pattern(f'%{{{token}}}').regex})\z"
    good, bad = TOKENS[token]
    got = {r.t: r.m for r in spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", F.col("t").rlike(whole).alias("m")).collect()}
    assert got == {t: t in good for t in good + bad}
    assert re.search(r"%\{", whole) is None


def test_access_lines_with_escaped_quotes_are_read(spark, tmp_path):
    head = r'192.0.2.1 - - [01/Mar/2026:10:00:00 +0000] "GET /a\"b HTTP/1.1" 200 5'
    lines = [head, head + r' "-" "x \"y\""', head + ' "cut', "nothing"]
    spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").write.parquet(str(tmp_path / "log_lines.parquet"))
    got = {r.line_id: (r.format, r.request, r.referrer, r.agent) for r in logs.multi_format_log_parse(spark, str(tmp_path)).collect()}
    request = r'GET /a\"b HTTP/1.1'
    assert got == {0: ("common", request, None, None), 1: ("combined", request, "-", r'x \"y\"'), 2: ("common", request, None, None)}
