"""Toxic passages: maximum-scoring segments over the words' log-odds, judged by extreme-value statistics.

*Fitting* counts in how many labelled documents of each class a word stands and takes the log-odds of each word with a
Dirichlet prior that is proportional to the word's share of all text, so rare words stay near zero. Words whose
log-odds stand out from their own spread are the terms of the model. *Scoring* gives a term its
log-odds and every other word a small loss. A passage is then a run of words that no longer or
shorter run beats, and all of them are found in one scan of the document. The chance of such a sum
in clean text falls exponentially (Karlin and Altschul), which turns sums of texts of any length
into expected counts; a logistic curve turns those into the probability of the label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.store import in_chunks, stored
from rowsmith.llm.words import LETTERS_AND_DIGITS, U64, words_of
from rowsmith.sources.work import read_table

#: Share of terms in a toxic passage; it sets the loss of each other word.
DENSITY = 0.1
#: The extreme-value scale constant K: how many independent starts a word of text counts for.
STARTS = 0.1


@dataclass
class ToxicityModel:
    """Terms (sorted word hashes) with their log-odds, the decay of chance scores, and the logistic curve."""

    terms: np.ndarray
    odds: np.ndarray
    decay: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0


def maximal_segments(first: np.ndarray, gain: np.ndarray, loss: float) -> list[tuple[int, int, float]]:
    """All maximal scoring runs, given the words that gain (their places, ascending) and the loss of each other word.

    A run is ``(first word, word after its last, sum)``. Each gaining word is put on a stack once and
    merged once, so the time is linear.
    """
    runs: list[tuple[int, int, float, float]] = []  # first word, end, sum before it, sum after it
    total, at = 0.0, 0
    for place, value in zip(first.tolist(), gain.tolist()):
        before = total - loss * (place - at)
        total, at = before + value, place + 1
        start, low, high = place, before, total
        held = len(runs) - 1
        while held >= 0:
            # the nearest earlier run that starts lower; if it also ends lower, the two are joined
            while held >= 0 and runs[held][2] >= low:
                held -= 1
            if held < 0 or runs[held][3] >= high:
                break
            start, _, low, _ = runs[held]
            del runs[held:]
            held -= 1
        runs.append((start, at, low, high))
    return [(start, end, high - low) for start, end, low, high in runs]


def _evidence(texts: pa.Array, model: ToxicityModel, passages: bool) -> tuple[np.ndarray, list]:
    """For each text, minus the log of the expected number of chance passages as good as its best ones; the passages."""
    words = words_of(texts, LETTERS_AND_DIGITS, fold_case=True)
    sizes = np.diff(words.first)
    result, found = -np.log(1 + STARTS * sizes), [[] for _ in sizes]
    if not len(model.terms) or not len(words.hash):
        return result, found
    term = np.minimum(np.searchsorted(model.terms, words.hash), len(model.terms) - 1)
    hits = np.flatnonzero(model.terms[term] == words.hash)
    text = np.searchsorted(words.first, hits, "right") - 1
    raw = words.data.tobytes() if passages else b""
    for t in np.unique(text).tolist():
        own = hits[np.searchsorted(text, t) : np.searchsorted(text, t, "right")]
        base = math.log(1 + STARTS * sizes[t])
        # independent passages: their evidence adds up, each paid for by the places it could be at
        gains = [(a, b, model.decay * s - base) for a, b, s in maximal_segments(own, model.odds[term[own]], -math.log(1 - DENSITY))]
        good = [g for g in gains if g[2] > 0]
        result[t] = sum(g[2] for g in good) if good else max(g[2] for g in gains)
        found[t] = [(raw[words.start[a] : words.end[b - 1]].decode("utf-8", "replace"), math.exp(-g)) for a, b, g in good] if passages else []
    return result, found


def fit_toxicity(labelled: DataFrame, class_sizes: tuple[int, int], prior_share: float = 0.02, min_odds: float = 3.0, min_deviation: float = 2.0) -> ToxicityModel:
    """Learn from rows ``text, label`` (1: toxic, 0: clean); ``class_sizes``: how many clean and toxic rows they stand for.

    ``labelled`` must be of bounded size: the terms and one number for each row come to the submitting process.
    A word becomes a term if its log-odds reach ``min_odds`` and ``min_deviation`` times their own spread;
    the prior weighs ``prior_share`` of what was counted. Without rows of both classes the model has no terms and gives every text the same score.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            words = words_of(batch.column("text"), LETTERS_AND_DIGITS, fold_case=True)
            order = np.argsort(words.hash, kind="stable")
            value, text = words.hash[order], words.text_of()[order]
            once = np.ones(len(value), bool)  # a word counts once for each text, however often one repeats it
            once[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
            toxic = batch.column("label").to_numpy(zero_copy_only=False)[text[once]] == 1
            word, which = np.unique(value[once], return_inverse=True)
            counts = [np.bincount(which[mask], minlength=len(word)) for mask in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), *map(pa.array, counts)], ["word", "toxic", "clean"])

    counts = stored(labelled.mapInArrow(counted, "word long, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "word_counts")
    toxic_all, clean_all = (int(x or 0) for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    empty = ToxicityModel(np.zeros(0, U64), np.zeros(0))
    prevalence = class_sizes[1] / max(1, sum(class_sizes))
    empty.intercept = math.log((prevalence + 1e-3) / (1 - prevalence + 1e-3))
    if not toxic_all or not clean_all:
        return empty

    prior_words = prior_share * (toxic_all + clean_all)
    prior = prior_share * (F.col("toxic") + F.col("clean"))

    def log_odds(count: str, total: int) -> Column:
        return F.log((F.col(count) + prior) / (total + prior_words - F.col(count) - prior))

    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    odds = log_odds("toxic", toxic_all) - log_odds("clean", clean_all)
    terms = counts.select("word", odds.alias("odds"), (F.col("clean") + prior).alias("clean")).where((odds >= min_odds) & (odds >= min_deviation * spread)).toPandas()
    terms = terms.assign(word=terms["word"].to_numpy(np.int64).view(U64)).sort_values("word")
    if not len(terms):
        return empty
    model = ToxicityModel(terms["word"].to_numpy(U64), terms["odds"].to_numpy(float))

    # the decay solves: the mean of exp(decay * score) over clean text is 1
    share = terms["clean"].to_numpy(float) / (clean_all + prior_words)
    low, high = 0.0, 50.0
    for _ in range(100):
        model.decay = (low + high) / 2
        mean = (1 - share.sum()) * (1 - DENSITY) ** model.decay + (share * np.exp(model.decay * model.odds)).sum()
        low, high = (low, model.decay) if mean > 1 else (model.decay, high)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(_evidence(batch.column("text"), model, False)[0]), batch.column("label").cast(pa.int32())], ["x", "label"])

    sample = labelled.mapInArrow(weighed, "x double, label int").toPandas()
    x, y = sample["x"].to_numpy(float), sample["label"].to_numpy(float)
    weight = np.where(y == 1, class_sizes[1] / max(1, y.sum()), class_sizes[0] / max(1, (1 - y).sum()))
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):  # Newton steps of a logistic regression with a slight pull to zero
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 0.01 * beta
        beta = beta + np.linalg.solve((design * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ design + 0.01 * np.eye(2), slope)
    model.slope, model.intercept = max(0.0, float(beta[0])), float(beta[1])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``passages`` (text, and how many as good are expected by chance).

    All other columns are kept, but for existing ones with the two new names. Null and empty texts score like clean text.
    """
    docs = docs.drop("score", "passages")
    names = docs.columns
    schema = docs.select("*", F.lit(0.0).alias("score"), F.array(F.struct(F.lit("").alias("text"), F.lit(0.0).alias("expected"))).alias("passages")).schema
    kind = pa.list_(pa.struct([("text", pa.string()), ("expected", pa.float64())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, text_column):
            evidence, passages = _evidence(batch.column(text_column), model, True)
            score = 1 / (1 + np.exp(-np.clip(model.slope * evidence + model.intercept, -30, 30)))
            found = pa.array([[{"text": text, "expected": e} for text, e in p] for p in passages], kind)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(score), found], [*names, "score", "passages"])

    return docs.mapInArrow(scored, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents that fitting never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, most_per_class: int = 10_000) -> ToxicityModel:
    """Fit on up to ``most_per_class`` labelled documents of each class, chosen by a hash of their id."""
    labels = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    sizes = {row[0]: row[1] for row in labels.groupBy("label").count().collect()}
    clean, toxic = (labels.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_class) for c in (0, 1))
    chosen = F.broadcast(clean.union(toxic))  # at most twice ``most_per_class`` rows
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("text").agg(F.max("label").alias("label"))  # copies count once
    return fit_toxicity(stored(texts, "labelled_texts"), (sizes.get(0, 0), sizes.get(1, 0)))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that is fitted on labelled documents outside the held-out fifth."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
