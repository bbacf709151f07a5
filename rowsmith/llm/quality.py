"""Quality of texts from rules that may each be wrong: they vote, and the votes are weighed by how reliable they prove.

Each rule looks at one share of a text, such as that of symbols. It votes for a sound text below one bound, against it above
another, and abstains between them. No labels are needed: how often each rule votes against sound and against poor texts is
estimated from how the rules agree over the whole corpus, by expectation-maximisation. Texts of equal votes are alike to it, so a count
for each combination of votes is all it needs, at most three to the power of the number of rules. The result is the probability that a text is sound,
given its votes: a text may break a rule and stay, if the rule is often wrong or others speak for the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.store import in_chunks, stored
from rowsmith.llm.words import NOT_SPACE, U64, bytes_except, mix, run_hashes, words_of
from rowsmith.sources.work import read_table

#: Counts that ``with_measures`` adds, in this order.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_marks", "n_bare_words")

_LINE = bytes_except(b"\n")
_SYMBOL = ~bytes_except(b"#*$%&|<>")
_MARK = ~bytes_except(bytes(i for i in range(33, 127) if not chr(i).isalnum()))
_CAPITAL = ~bytes_except(bytes(range(65, 91)))
_LATER_BYTE = ~bytes_except(bytes(range(0x80, 0xC0)))
_LETTER = ~bytes_except(bytes([*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]))


@dataclass(frozen=True)
class Rule:
    """Votes for a text if ``part / whole`` is at most ``sound``, against it from ``poor`` on."""

    part: str
    whole: str
    sound: float
    poor: float

    def vote(self) -> Column:
        """1 for the text, -1 against it, 0 for neither; 0 as well where ``whole`` is 0 or null."""
        share = F.when(F.col(self.whole) > 0, F.col(self.part) / F.col(self.whole))
        return F.when(share <= self.sound, 1).when(share >= self.poor, -1).otherwise(0)


RULES = (
    Rule("n_symbols", "word_chars", 0.01, 0.05),
    Rule("n_marks", "word_chars", 0.08, 0.13),
    Rule("n_bare_words", "n_words", 0.05, 0.25),
    Rule("n_capitals", "n_letters", 0.15, 0.5),
    Rule("n_repeat_words", "n_words", 0.1, 0.3),
    Rule("n_dup_lines", "n_lines", 0.05, 0.3),
)


@dataclass(frozen=True)
class Reliability:
    """The share of sound texts, and how often each rule that votes does so against sound and against poor texts."""

    sound: float
    against_sound: tuple[float, ...]
    against_poor: tuple[float, ...]


def _measures(texts: pa.Array) -> list[np.ndarray]:
    words, lines = words_of(texts, NOT_SPACE), words_of(texts, _LINE)
    data, at = words.data, words.text_start

    def running(flags: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(flags)])

    in_word, letters = NOT_SPACE[data], running(_LETTER[data])
    filled = running(in_word)
    wordy = filled[lines.end] > filled[lines.start]
    line_text = lines.text_of()[wordy]
    distinct = np.unique(np.stack([line_text.astype(U64), lines.hash[wordy]]), axis=1)[0].astype(np.int64)
    n_lines = np.bincount(line_text, minlength=len(texts))

    text = words.text_of()
    runs = run_hashes(words.hash, 3)
    runs, own = mix(runs + text[: len(runs)].astype(U64)), np.flatnonzero(text[: len(runs)] == text[2:][: len(runs)])
    _, which, count = np.unique(runs[own], return_inverse=True, return_counts=True)
    again = own[count[which] > 1]
    covered = np.zeros(len(text) + 2, bool)
    covered[again] = covered[again + 1] = covered[again + 2] = True

    def by_text(total: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(total[edges])

    return [
        np.diff(words.first), by_text(running(in_word & ~_LATER_BYTE[data]), at), by_text(running(_SYMBOL[data]), at), n_lines - np.bincount(distinct, minlength=len(texts)),
        by_text(running(covered), words.first), n_lines, by_text(letters, at), by_text(running(_CAPITAL[data]), at), by_text(running(_MARK[data]), at), by_text(running(letters[words.end] == letters[words.start]), words.first),
    ]


def with_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the ``MEASURES`` of each text, as counts, in place of the text and of columns with their names.

    ``word_chars`` counts characters in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line,
    ``n_repeat_words`` words inside runs of three that stand in the text more than once, ``n_marks`` ASCII punctuation, ``n_bare_words`` words without a letter.
    Words are runs of characters other than ASCII white space. Null and empty texts count 0 of everything.
    """
    others = [c for c in docs.columns if c not in (*MEASURES, text_column)]
    schema = docs.select(*others, *(F.lit(0).cast("long").alias(m) for m in MEASURES)).schema

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, text_column):
            counts = (pa.array(m.astype(np.int64)) for m in _measures(batch.column(text_column)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *counts], [*others, *MEASURES])

    return docs.select(*others, text_column).mapInArrow(measured, schema)


def fit_reliability(votes: np.ndarray, counts: np.ndarray, prior: float = 0.05, steps: int = 200) -> Reliability:
    """Estimate reliabilities from combinations of votes (one row each) and how many texts have them.

    A few imagined texts for which each rule is mostly right keep the two classes from changing places, and decide where there are no others.
    """
    against, speaks = votes < 0, votes != 0
    share, wrong, right = 0.9, np.full(votes.shape[1], 0.01), np.full(votes.shape[1], 0.3)
    imagined = prior * counts.sum() + 1
    for _ in range(steps):
        odds = math.log(share / (1 - share)) + np.where(against, np.log(wrong / right), np.where(speaks, np.log((1 - wrong) / (1 - right)), 0)).sum(axis=1)
        sound = counts / (1 + np.exp(-np.clip(odds, -500, 500)))
        poor = counts - sound
        share = (sound.sum() + 0.9 * imagined) / (counts.sum() + imagined)
        wrong = (sound @ against + 0.01 * imagined) / (sound @ speaks + imagined)
        right = np.maximum((poor @ against + 0.3 * imagined) / (poor @ speaks + imagined), wrong)  # a vote against a text never speaks for it
    return Reliability(float(share), tuple(wrong.tolist()), tuple(right.tolist()))


def learn_reliability(measured: DataFrame, rules: Sequence[Rule] = RULES) -> Reliability:
    """Reliabilities of ``rules`` over all rows of ``measured``."""
    names = [f"vote_{i}" for i in range(len(rules))]
    rows = measured.select(*(rule.vote().alias(name) for name, rule in zip(names, rules))).groupBy(*names).count().collect()
    table = np.array([tuple(row) for row in rows], np.int64).reshape(len(rows), len(rules) + 1)
    return fit_reliability(table[:, :-1], table[:, -1].astype(float))


def probability_sound(reliability: Reliability, rules: Sequence[Rule] = RULES) -> Column:
    """The probability that a text is sound, given the votes of ``rules`` on its measures."""
    odds = F.lit(math.log(reliability.sound / (1 - reliability.sound)))
    for rule, wrong, right in zip(rules, reliability.against_sound, reliability.against_poor):
        odds += F.when(rule.vote() < 0, math.log(wrong / right)).when(rule.vote() > 0, math.log((1 - wrong) / (1 - right))).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents to keep: long enough, not mostly repeated, and likelier sound than poor by the rules' votes."""
    measured = stored(with_measures(read_table(spark, sf_dir, "documents").select("doc_id", "text")), "text_measures")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    sound = probability_sound(learn_reliability(measured))
    return measured.select("doc_id", *MEASURES[:5], failed.alias("base_failed"), (~failed & (sound >= 0.5)).alias("kept"), sound.alias("sound"))
