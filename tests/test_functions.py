"""Column functions: strict casts, record-expression logic, list functions, JSON walks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rowsmith.functions import casts, documents as doc
from rowsmith.sources.text import unquote


def one_col(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_name}")


def test_decimal_cast_accepts_only_strict_numeric_text(spark):
    vals = ["12.50", "1e3", "-0.5", ".5", "5.", " 12.50", "12,50", "n/a", "", "free", None]
    c = casts.to_decimal("x")
    rows = one_col(spark, vals).select("x", c.value.alias("v"), c.error.alias("e")).collect()
    got = {r.x: (r.v, r.e is not None) for r in rows}
    assert got["12.50"] == (Decimal("12.5"), False)
    assert got["1e3"] == (Decimal("1000"), False)
    assert got[".5"][0] == Decimal("0.5") and got["5."][0] == Decimal("5")
    for bad in [" 12.50", "12,50", "n/a", "", "free"]:
        assert got[bad] == (None, True), bad
    assert got[None] == (None, False)


def test_whole_number_cast(spark):
    c = casts.to_long("x")
    rows = one_col(spark, ["12.00", "1e3", "1.5", "99999999999999999999", "-7"]).select("x", c.value.alias("v"), c.error.alias("e")).collect()
    got = {r.x: (r.v, r.e is not None) for r in rows}
    assert got["12.00"] == (12, False)
    assert got["1e3"] == (1000, False)
    assert got["-7"] == (-7, False)
    assert got["1.5"] == (None, True)
    assert got["99999999999999999999"] == (None, True)


def test_boolean_cast_rejects_words_spark_accepts(spark):
    c = casts.to_boolean("x")
    rows = one_col(spark, ["true", "FALSE", "True", "yes", "1", None]).select("x", c.value.alias("v"), c.error.alias("e")).collect()
    got = {r.x: (r.v, r.e is not None) for r in rows}
    assert got["true"] == (True, False) and got["FALSE"] == (False, False) and got["True"] == (True, False)
    assert got["yes"] == (None, True) and got["1"] == (None, True)
    assert got[None] == (None, False)


def test_instant_cast_needs_offset_and_real_date(spark):
    c = casts.to_timestamp("x")
    vals = ["2026-03-05T04:00:02+02:00", "2026-03-02T23:19:05.7769Z", "2026-03-07", "2026-02-30T00:00:00Z",
            "2026-03-01 00:00:00Z", "2026-03-01T00:00Z"]
    rows = one_col(spark, vals).select("x", c.value.alias("v"), c.error.alias("e")).collect()
    got = {r.x: (r.v, r.e is not None) for r in rows}
    assert got["2026-03-05T04:00:02+02:00"] == (dt.datetime(2026, 3, 5, 2, 0, 2), False)
    assert got["2026-03-02T23:19:05.7769Z"] == (dt.datetime(2026, 3, 2, 23, 19, 5, 776000), False)
    for bad in ["2026-03-07", "2026-02-30T00:00:00Z", "2026-03-01 00:00:00Z", "2026-03-01T00:00Z"]:
        assert got[bad] == (None, True), bad


def test_unquote_decodes_only_whole_json_strings(spark):
    # made-up log lines for the test
    lines = ['"caf\\u00e9 \\"ok\\""', '"GET /" 200 1234', 'plain', '"x"\r', '"bad \\q"', '""']
    got = [r.t for r in one_col(spark, lines).select(unquote("x").alias("t")).collect()]
    assert got == ['café "ok"', '"GET /" 200 1234', "plain", '"x"\r', '"bad \\q"', ""]


def test_document_walk_treats_list_and_object_alike(spark):
    docs = [
        '{"Account": {"Order": [{"Product": [{"SKU": "a"}, {"SKU": "b"}]}, {"Product": {"SKU": "c"}}]}}',
        '[{"Account": {"Order": {"Product": [{"SKU": 1}]}}}, {"Account": {"Order": []}}]',
        '{"Account": {"Order": [{"Product": []}, {"OrderID": "x"}]}}',
        '42',
        'null',
    ]
    df = one_col(spark, docs).select(doc.parse("x").alias("v"))
    skus = F.transform(doc.walk(F.col("v"), "Account", "Order", "Product"), lambda p: doc.render_text(doc.get(p, "SKU")))
    got = [r.s for r in df.select(skus.alias("s")).collect()]
    assert got == [["a", "b", "c"], ["1"], [], [], []]


def test_document_numbers_and_kinds(spark):
    df = one_col(spark, ['{"q": 3}', '{"q": 3.5}', '{"q": "3"}', '{"q": null}', '{"q": true}', '{}']).select(doc.parse("x").alias("v"))
    q = doc.get(F.col("v"), "q")
    got = [(r.w, r.k) for r in df.select(doc.whole_number(q).alias("w"), doc.kind(q).alias("k")).collect()]
    assert got == [(3, "number"), (None, "number"), (None, "string"), (None, "null"), (None, "boolean"), (None, "missing")]


def test_path_outcomes_tell_value_null_absent_and_error_apart(spark):
    docs = ['{"a": {"b": 1}}', '{"a": {"b": null}}', '{"a": null}', '{"a": {}}', '{}', '{"a": 5}', '{"a": [1]}']
    df = one_col(spark, docs).select(doc.parse("x").alias("v"))
    got = [r.o for r in df.select(doc.path_outcome(F.col("v"), "a", "b").alias("o")).collect()]
    assert got == ["value", "null", "null", "absent", "absent", "error", "error"]
    req = doc.field(F.col("v"), "a", "b")
    opt = doc.field(F.col("v"), "a", "b", required=False)
    rows = df.select(req.error.alias("r"), opt.error.alias("o")).collect()
    assert [r.r for r in rows] == [None, None, None, "Missing required field: a.b", "Missing required field: a.b",
                                   "Not an object on the path to a.b", "Not an object on the path to a.b"]
    assert [r.o for r in rows] == [None, None, None, None, None,
                                   "Not an object on the path to a.b", "Not an object on the path to a.b"]


def test_out_of_range_numbers_are_errors_and_zero_exponents_are_zero(spark):
    c, d = casts.to_decimal("x"), casts.to_double("x")
    rows = one_col(spark, ["0E40", "-0.0e99", "1e400", "1e30"]).select(
        "x", c.value.alias("dv"), c.error.isNotNull().alias("de"), d.value.alias("fv"), d.error.isNotNull().alias("fe")).collect()
    got = {r.x: (r.dv, r.de, r.fv, r.fe) for r in rows}
    assert got["0E40"][:2] == (Decimal(0), False) and got["-0.0e99"][:2] == (Decimal(0), False)
    assert got["1e400"] == (None, True, None, True)
    assert got["1e30"] == (None, True, 1e30, False)


def test_text_of_any_column(spark):
    df = spark.createDataFrame([("a", 12, [1, None], (1.5, None))], "s string, n bigint, l array<int>, t struct<x:double,y:string>")
    got = df.select(*[casts.to_text(df, c).alias(c) for c in df.columns]).collect()[0]
    assert (got.s, got.n, got.l, got.t) == ("a", "12", "[1,null]", '{"x":1.5,"y":null}')
