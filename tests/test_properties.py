"""Property checks: strict casts against Python's decimal grammar, row numbering against a sort."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st

from rowsmith.functions import casts
from rowsmith.operators import align

GRAMMAR = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

numberish = st.one_of(
    st.from_regex(r"[+-]?[0-9]{1,6}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})?", fullmatch=True),
    st.from_regex(r"[+-]?\.[0-9]{1,4}", fullmatch=True),
    st.text(alphabet=" 0123456789.,+-eEnax", min_size=0, max_size=8),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(numberish, min_size=1, max_size=60))
def test_decimal_cast_accepts_exactly_the_grammar(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    c = casts.to_decimal("t")
    for r in df.select("t", c.value.alias("v"), c.error.alias("e")).collect():
        if GRAMMAR.fullmatch(r.t):
            with localcontext() as ctx:
                ctx.prec = 80
                expected = Decimal(r.t)
                fits = abs(expected) < Decimal("1e20") and expected == expected.quantize(Decimal("1e-18"))
            if fits:  # within decimal(38,18)
                assert r.e is None and r.v == expected, r.t
        else:
            assert r.v is None and r.e is not None, r.t


@settings(max_examples=5, deadline=None)
@given(st.sets(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=200), st.integers(1, 6))
def test_numbering_matches_a_sort(spark, keys, partitions):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(partitions)
    numbered = align.number_rows(df, "k", partitions=partitions)
    got = sorted((r.k, r[align.POS]) for r in numbered.frame.collect())
    assert got == [(k, i) for i, k in enumerate(sorted(keys))]
    assert numbered.count == len(keys)


def test_grammar_reference_agrees_with_decimal():
    for t in ["1", "1.", ".5", "+1e3", "-0.0", "1e", "e1", " 1", "1,0", "", "."]:
        ok = GRAMMAR.fullmatch(t) is not None
        try:
            Decimal(t)
            parses = t.strip() == t
        except InvalidOperation:
            parses = False
        assert ok == parses, t


ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})")

instantish = st.one_of(
    st.from_regex(r"20[0-9]{2}-[01][0-9]-[0-3][0-9]T[0-2][0-9]:[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?(Z|[+-][01][0-9]:[0-5][0-9])",
                  fullmatch=True),
    st.from_regex(r"20[0-9]{2}-[01][0-9]-[0-3][0-9]([T ][0-2][0-9]:[0-5][0-9](:[0-5][0-9])?)?(Z|[+-][0-9]{2}:?[0-9]{2})?", fullmatch=True),
)


def _python_instant(text: str):
    import datetime as dt

    if not ISO.fullmatch(text):
        return "error"
    main, frac, zone = re.fullmatch(r"(.{19})(\.[0-9]+)?(.*)", text).groups()
    try:
        base = dt.datetime.fromisoformat(main + (zone.replace("Z", "+00:00")))
    except ValueError:
        return "error"
    if not (-18 * 3600 <= base.utcoffset().total_seconds() <= 18 * 3600):
        return "error"
    millis = int((frac or ".0")[1:4].ljust(3, "0"))
    return (base.astimezone(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(milliseconds=millis))


@settings(max_examples=10, deadline=None)
@given(st.lists(instantish, min_size=1, max_size=60))
def test_instant_cast_accepts_exactly_real_iso_instants(spark, texts):
    c = casts.to_timestamp("t")
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", c.value.alias("v"), c.error.alias("e")).collect():
        expected = _python_instant(r.t)
        if expected == "error":
            assert r.v is None and r.e is not None, r.t
        else:
            assert r.e is None and r.v == expected, r.t


lineish = st.one_of(
    st.text(alphabet='"\\abnrtu/0F9 \té\r', max_size=12),
    st.builds(lambda s: '"' + s + '"', st.text(alphabet='"\\abnrtu/0F9 é', max_size=10)),
    st.builds(lambda s: __import__("json").dumps(s, ensure_ascii=False), st.text(max_size=10).filter(
        lambda s: not any(0xD800 <= ord(ch) <= 0xDFFF for ch in s))),
)


def _python_unquote(line: str) -> str:
    import json

    if len(line) >= 2 and line[0] == '"' and line[-1] == '"':
        try:
            value = json.loads(line)
        except ValueError:
            return line
        if isinstance(value, str) and not any(ord(ch) < 0x20 for ch in line):
            return value
    return line


@settings(max_examples=10, deadline=None)
@given(st.lists(lineish, min_size=1, max_size=60))
def test_unquote_matches_a_json_decoder(spark, lines):
    from rowsmith.sources.text import unquote

    # made-up log lines for the test
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
    for r in df.select("i", "t", unquote("t").alias("u")).collect():
        assert r.u == _python_unquote(r.t), repr(r.t)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet="ab=12 \u0001x;", max_size=14), min_size=1, max_size=60))
def test_one_pass_matching_equals_a_plain_search(spark, lines):
    from rowsmith.functions.patterns import compile_pattern
    from rowsmith.operators import logs as lp

    pattern = r"a=(?<a>[0-9]*)(?: b=(?<b>\S+))?"
    cp = compile_pattern(pattern)
    rx = re.compile(cp.regex)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string")
    out = {r.i: r.c for r in lp.parse_column(df, "line", cp, "c", keep_empty=True).collect()}
    for i, t in enumerate(lines):
        m = rx.search(t)
        if m is None:
            assert out[i] is None, repr(t)
        else:
            assert (out[i].a, out[i].b) == (m.group(1) or "", m.group(2) or ""), repr(t)


@settings(max_examples=5, deadline=None)
@given(st.data())
def test_zip_pairs_like_python_zip(spark, data):
    import pytest

    from rowsmith.errors import RecordError

    n = data.draw(st.integers(1, 80))
    a = data.draw(st.sets(st.integers(-10**9, 10**9), min_size=n, max_size=n))
    b = data.draw(st.sets(st.integers(-10**9, 10**9), min_size=n, max_size=n))
    left = spark.createDataFrame([(k, f"a{k}") for k in a], "ka bigint, va string")
    right = spark.createDataFrame([(k, f"b{k}") for k in b], "kb bigint, vb string")
    got = sorted((r.va, r.vb) for r in align.zip_rows([left, right], ["ka", "kb"]).collect())
    assert got == sorted((f"a{x}", f"b{y}") for x, y in zip(sorted(a), sorted(b)))
    with pytest.raises(RecordError):
        align.zip_rows([left, right.limit(n - 1) if n > 1 else right.where("false")], ["ka", "kb"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 5), st.integers(0, 99)), min_size=1, max_size=80),
       st.integers(1, 4))
def test_newest_per_key_in_any_batching(spark, rows, batches):
    import os
    import tempfile

    from rowsmith.sources.tables import merge_latest, read_latest

    df = spark.createDataFrame([(k, t, p, f"v{k}-{t}-{p}") for k, t, p in rows], "k int, t int, p int, v string")
    expected = {}
    for k, t, p in rows:
        expected[k] = max(expected.get(k, (t, p)), (t, p))
    table = os.path.join(tempfile.mkdtemp(prefix="merge-prop-"), "t")
    for i in range(batches):
        merge_latest(spark, table, df.where(f"pmod(p, {batches}) = {i}"), ["k"], ["t", "p"])
    got = {r.k: (r.t, r.p, r.v) for r in read_latest(spark, table).collect()}
    assert got == {k: (t, p, f"v{k}-{t}-{p}") for k, (t, p) in expected.items()}


sku = st.one_of(st.none(), st.text(alphabet="xyz", min_size=1, max_size=3), st.integers(0, 9))
product = st.one_of(st.fixed_dictionaries({}, optional={"SKU": sku}), st.none(), st.integers(0, 3))
products = st.one_of(st.lists(product, max_size=3), product)
order = st.one_of(st.fixed_dictionaries({}, optional={"Product": products}), st.text(alphabet="o", max_size=1))
orders_ = st.one_of(st.lists(order, max_size=3), order, st.none())
account = st.fixed_dictionaries({}, optional={"Order": orders_})
document = st.one_of(st.fixed_dictionaries({}, optional={"Account": st.one_of(account, st.lists(account, max_size=2))}),
                     st.lists(st.fixed_dictionaries({"Account": account}), max_size=2), st.none(), st.integers())


def _python_walk(doc, keys):
    def items(x):
        return x if isinstance(x, list) else [x] if isinstance(x, dict) else []

    level = items(doc)
    for k in keys:
        level = [i for e in level for i in items(e.get(k) if isinstance(e, dict) else None)]
    return level


@settings(max_examples=5, deadline=None)
@given(st.lists(document, min_size=1, max_size=40))
def test_document_walk_matches_a_python_walker(spark, docs):
    import json

    from pyspark.sql import functions as F

    from rowsmith.functions import documents as doc

    df = spark.createDataFrame([(i, json.dumps(d)) for i, d in enumerate(docs)], "i int, t string")
    skus = F.transform(doc.walk(doc.parse("t"), "Account", "Order", "Product"), lambda p: doc.render_text(doc.get(p, "SKU")))
    got = {r.i: r.s for r in df.select("i", skus.alias("s")).collect()}
    for i, d in enumerate(docs):
        expected = [None if not isinstance(p, dict) or p.get("SKU") is None else str(p["SKU"])
                    for p in _python_walk(d, ["Account", "Order", "Product"])]
        assert got[i] == expected, json.dumps(d)
