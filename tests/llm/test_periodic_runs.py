"""Periodic runs against a search of all stretches and periods, on made-up texts."""

from __future__ import annotations

import itertools
import random
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowsmith.llm import periodic
from rowsmith.llm.words import NOT_SPACE, words_of


def runs_by_search(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        same = [i + q < len(words) and words[i] == words[i + q] for i in range(len(words))]
        at = 0
        for agrees, stretch in itertools.groupby(same):
            size = len(list(stretch))
            if agrees and size + q >= max(least, 2 * q):
                found.setdefault((at, size + q), q)
            at += size
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_texts():
    luck = random.Random(8)
    yield from ("", "a", "a " * 11, "a " * 12, "a " * 300, "ab " * 3 + "c " * 40, "a b " * 20 + "b a " * 20, ("a b " * 4 + "a ") * 5, "a b " * 60 + "c " + "a b " * 60 + "c")
    for n in range(400):
        alphabet = "abcdef"[: luck.randint(1, 5)]
        words = []
        while len(words) < luck.choice((20, 80, 200)):
            block = luck.choices(alphabet, k=luck.randint(1, 30))
            words += (block * luck.randint(1, 6))[: luck.randint(1, 120)]
        yield " ".join(words)
    one, other = "a", "a b"  # Fibonacci words hold runs of many periods
    for _ in range(12):
        one, other = other, f"{other} {one}"
    yield other


def test_runs_match_a_search_of_all_periods():
    texts = list(made_up_texts())
    start, length, period = periodic.find_runs(words_of(pa.array(texts), NOT_SPACE))
    first, want = 0, []
    for text in texts:
        words = text.split()
        want += [(first + a, size, q) for a, size, q in runs_by_search(words)]
        first += len(words)
    assert list(zip(start.tolist(), length.tolist(), period.tolist())) == want


@pytest.mark.parametrize("block", ["the ", "a b c ", "a " * 1000 + "b "])
def test_long_repetitions_take_time_in_proportion(block):
    def seconds(n):
        words, begin = words_of(pa.array([block * (n // len(block.split()))]), NOT_SPACE), time.perf_counter()
        assert len(periodic.find_runs(words)[0]) >= 1
        return time.perf_counter() - begin

    seconds(20_000)
    assert seconds(800_000) < 40 * max(seconds(80_000), 0.02)


def test_collapsed_texts_keep_the_first_period_and_all_columns(spark):
    rows = [(1, "x  " + "a b c\n" * 9 + " d", "r", 1), (2, None, None, 2), (3, "", "s", 3), (None, "w " * 12, "t", 4), (3, "no run here", "s", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_runs int")
    got = {r.n_runs: r for r in periodic.with_periodic_runs(docs).collect()}
    assert [got[i].collapsed for i in range(1, 6)] == ["x a b c d", "", "", "w", "no run here"]
    assert [[tuple(run) for run in got[i].runs] for i in range(1, 6)] == [[(1, 27, 3)], [], [], [(0, 12, 1)], []]
    assert periodic.with_periodic_runs(docs.limit(0)).collect() == []
    report = {r.doc_id: r for r in periodic.run_report(docs.where(F.col("n_runs") != 5)).collect()}
    assert (report[1].start, report[1].length, report[1].period, report[1].exponent_milli) == (1, 27, 3, 9000)
    assert report[2].start is None and report[2].runs_sha256 == report[3].runs_sha256
