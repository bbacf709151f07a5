"""Collocations against plain counting, and the trie against a dictionary, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from rowsmith.llm import phrases

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def plain_collocations(rows, top, longest=3, least=10):
    counts, result = {}, []
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        n = sum(count for phrase, count in own.items() if len(phrase) == 1)
        frequent = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= least}
        ranked = []
        for phrase, a in frequent.items():
            inside = [f for other, f in frequent.items() if len(other) > len(phrase) and any(other[i : i + len(phrase)] == phrase for i in range(len(other)))]
            if any(100 * f >= 50 * a for f in inside):
                continue
            score, _, left, right = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        result += [(lang, i, text.decode(), -a, left, right, n, -score) for i, (score, a, text, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


def test_collocations_match_plain_counting(spark):
    luck = random.Random(2)
    words = ["New", "york", "of", "the", "É", "漢", "a-b", "x", "\x1f", "q\xa0q", *(f"w{i}" for i in range(40))]
    rows = [("en", None), (None, ""), ("xx", " .. \n"), (None, "one two " * 30), ("en", "the the the the " * 40), ("fr", "no, no; no")]
    for _ in range(400):
        text = "".join(luck.choice(words) + luck.choice([" ", " ", "  ", "\t", " ", ", ", ".", "\n", "\x0b"]) for _ in range(luck.randint(1, 120)))
        rows.append((luck.choice(["en", "en", "fr", None]), text.replace("of", "New York City")))
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(6)
    for options in ({}, {"trie_size": 20}, {"trie_size": 0}, {"longest": 4}):
        counts = phrases.count_phrases(docs, **options)
        longest = options.get("longest", 3)
        got = sorted(tuple(row) for row in phrases.collocations(counts, longest=longest, top=60).collect())
        assert got == plain_collocations(rows, 60, longest)


def test_an_empty_table_has_no_collocations(spark):
    assert phrases.collocations(phrases.count_phrases(spark.createDataFrame([], "lang string, text string"))).collect() == []


def test_trie_accepts_its_phrases_and_no_others():
    luck = random.Random(3)
    known = list({tuple(int(luck.paretovariate(0.6)) % 3000 + 1 for _ in range(luck.randint(1, 4))) for _ in range(20_000)})
    trie = phrases.build_trie(np.array([w for phrase in known for w in phrase], np.uint64), np.array([len(phrase) for phrase in known]))
    number = {phrase: i for i, phrase in enumerate(known)}
    asked = known + [tuple(luck.randint(1, 3200) for _ in range(luck.randint(1, 4))) for _ in range(20_000)]
    for size in range(1, 5):
        own = [phrase for phrase in asked if len(phrase) == size]
        state = np.zeros(len(own), np.int64)
        for word in np.array(own, np.uint64).T:
            state = trie.advance(state, trie.symbols(word))
        assert np.where(state >= 0, trie.accepts[state], -1).tolist() == [number.get(phrase, -1) for phrase in own]
