"""Packing and sampling against all possible answers of small cases, and long texts in the comparison of near duplicates."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np

from rowsmith.llm import near_duplicates, packing, segmentations


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    @cache
    def rest(left: tuple[int, ...]) -> int:
        if not left:
            return 0
        found = len(left)
        for chosen in range(1 << (len(left) - 1)):  # all companions of the first piece
            if left[0] + sum(n for i, n in enumerate(left[1:]) if chosen >> i & 1) <= capacity:
                found = min(found, 1 + rest(tuple(n for i, n in enumerate(left[1:]) if not chosen >> i & 1)))
        return found

    return rest(tuple(sorted(lengths)))


def test_plans_need_hardly_more_sequences_than_the_best_packing():
    luck, best = random.Random(3), 0
    for _ in range(200):
        lengths = [luck.randint(1, 12) for _ in range(luck.randint(1, 8))]
        counts = Counter(lengths)
        runs = defaultdict(list)
        for length, piece, each, sequence, _ in packing.plan_sequences(dict(counts), 12):
            runs[length].append((piece, each, sequence))
        filled = Counter()
        for length, own in runs.items():
            for (piece, each, sequence), end in zip(own, [*(r[0] for r in own[1:]), counts[length]]):
                for i in range(end - piece):
                    filled[sequence + i // each] += length
        fewest = fewest_sequences(lengths, 12)
        assert filled.total() == sum(lengths) and max(filled.values()) <= 12
        assert len(filled) <= fewest + 1
        best += len(filled) == fewest
    assert best >= 190


def test_segmentations_are_drawn_as_often_as_their_weight_says():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        words = segmentations.read_vocabulary(file.read(), 0.1)
    pieces = {words.data[words.starts[i] : words.starts[i + 1]].tobytes().decode(): (i, w) for i, w in zip(words.ids, words.weights)}

    def ways(text: str) -> list[tuple[tuple[int, ...], float]]:
        if not text:
            return [((), 0.0)]
        return [((pieces[text[:n]][0], *ids), pieces[text[:n]][1] + weight) for n in range(1, len(text) + 1) if text[:n] in pieces for ids, weight in ways(text[n:])]

    draws = 40_000
    for word in ("the", "token"):
        ids, first = segmentations.sample_pieces(np.arange(draws), [word] * draws, words, 0)
        seen = Counter(tuple(ids[a:b].tolist()) for a, b in zip(first, first[1:]))
        every = {tuple(map(int, ids)): math.exp(weight) for ids, weight in ways(" " + word)}
        assert len(every) > 4 and set(seen) <= set(every)
        for ids, weight in every.items():
            share = weight / sum(every.values())
            assert abs(seen[ids] / draws - share) < 5 * math.sqrt(share / draws) + 1e-4


def test_blocks_of_long_texts_find_the_same_groups(spark, monkeypatch):
    # made-up chains: each text changes more words of the same start, so only neighbours are alike
    rows, words = [], [f"w{i}" for i in range(300)]
    for n in range(24):
        words = [f"x{n}" if i % 100 == n * 4 else w for i, w in enumerate(words)]
        rows.append((n, " ".join(words)))
    table = spark.createDataFrame([*rows, (99, "some other text of more than five words")], "doc_id long, text string")
    whole = sorted(map(tuple, near_duplicates.near_duplicate_groups(table).collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 700)
    assert sorted(map(tuple, near_duplicates.near_duplicate_groups(table).collect())) == whole
    assert [r[2] for r in whole] == [0] * 24 + [99]
