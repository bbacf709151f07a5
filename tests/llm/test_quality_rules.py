"""Text measures against plain Python, votes on made-up combinations, and verdicts against labels that were never learned from."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np

from rowsmith.llm import quality


def measured_plainly(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_measures_match_plain_python(spark):
    luck = random.Random(6)
    texts = [None, "", " \n\t\n ", "a", "a b", "a b c", "a b c a b c", "x\nx\n x\n\n\nx", "é漢 #|\r\né漢 #|\r\n", "w " * 5000, "a\x0bb\x1fc d"]
    texts += ["".join(luck.choices("ab#é \n\n ", k=luck.randint(1, 200))) for _ in range(300)]
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "n int, text string, n_words string").repartition(3)
    got = {r.n: tuple(r[m] for m in quality.MEASURES[:5]) for r in quality.with_measures(rows).collect()}
    assert got == {i: measured_plainly(text) for i, text in enumerate(texts)}


def test_reliability_is_found_without_labels():
    luck = np.random.default_rng(1)
    sound = luck.random(200_000) < 0.85
    wrong, right = np.array([0.01, 0.02, 0.15]), np.array([0.7, 0.6, 0.5])
    votes = np.where(luck.random((len(sound), 3)) < np.where(sound[:, None], wrong, right), -1, 1) * (luck.random((len(sound), 3)) < 0.9)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    got = quality.fit_reliability(patterns, counts.astype(float), prior=0.0001)
    assert abs(got.sound - 0.85) < 0.03
    assert np.abs(np.array(got.against_sound) - wrong).max() < 0.03 and np.abs(np.array(got.against_poor) - right).max() < 0.1


def test_an_unreliable_rule_alone_rejects_nothing(spark):
    # made-up counts: the first rule is against half of all texts, whatever the others say
    rows = [(1000 * (i % 2), 0 if i % 20 else 900, 1000) for i in range(400)]
    rules = [quality.Rule("n_symbols", "n_words", 0.1, 0.5), quality.Rule("n_marks", "n_words", 0.1, 0.5), quality.Rule("n_marks", "n_words", 0.2, 0.6)]
    table = spark.createDataFrame(rows, "n_symbols int, n_marks int, n_words int")
    kept = table.withColumn("sound", quality.probability_sound(quality.learn_reliability(table, rules), rules)).collect()
    assert all((r.sound >= 0.5) == (r.n_marks == 0) for r in kept)


def test_an_empty_table_has_no_verdicts(spark):
    empty = quality.with_measures(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.select(quality.probability_sound(quality.learn_reliability(empty))).collect() == []


def test_verdicts_agree_with_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = quality.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("not base_failed").collect()
    assert np.mean([r.kept for r in rows if r.quality == 1]) > 0.98
    assert np.mean([r.kept for r in rows if r.quality == 0]) < 0.05
