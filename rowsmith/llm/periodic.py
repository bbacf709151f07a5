"""Stretches of text that repeat themselves: runs of words with a period.

In a run of period ``q`` each word equals the one ``q`` places on, so text and text shifted by ``q`` (a diagonal)
agree over a stretch of at least ``q`` words. That guarantees seeds:

1. *Seeds.* Lags are taken in classes, each twice as long as the one before. The shortest stretch that a lag of the
   class can have is the seed length; equal seeds of one document at such a distance are a pair.
2. *Covered places.* On each diagonal only the first seed of a row of neighbours is extended; the others are covered by it.
   A long repetition of something short would still give pairs in the square of its length. Inside it seeds
   are known to lead back to the shorter period, so only those at its two ends are paired.
3. *Extension.* Each pair is extended both ways as far as the words agree, by bisection over hashes.

With that, time grows with the length of a text times its logarithm, whatever the text repeats.
Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.store import in_chunks
from rowsmith.llm.words import NOT_SPACE, U64, Words, mix, ranges, span_hasher, spaced, strings, words_of

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _agreeing(same: Callable[[np.ndarray], np.ndarray], room: np.ndarray) -> np.ndarray:
    """The largest number of words, up to ``room``, for which ``same`` holds; it holds for all smaller ones too."""
    low, high = np.zeros_like(room), room.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        agrees = same(middle)
        low, high = np.where(agrees, middle, low), np.where(agrees, high, middle - 1)
    return low


def _seed_pairs(place: np.ndarray, group: np.ndarray, inner: np.ndarray, ends: np.ndarray, low: int, high: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in one group whose distance is from ``low`` to below ``high``, but for those with both in ``inner``.

    ``place`` ascends in each group. ``ends`` marks the places whose partner may be an inner one on either side.
    """
    code = group * n + place

    def partners(which: np.ndarray, nearest: np.ndarray, farthest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        base = group[which] * n
        first = np.searchsorted(code, base + np.clip(nearest, 0, n))
        count = np.maximum(np.searchsorted(code, base + np.clip(farthest, 0, n)) - first, 0)
        return np.repeat(place[which], count), place[ranges(first, count)]

    ahead, behind = np.flatnonzero(~inner), np.flatnonzero(ends)
    one, other = partners(ahead, place[ahead] + low, place[ahead] + high)
    later, earlier = partners(behind, place[behind] - high + 1, place[behind] - low + 1)
    return np.concatenate([one, earlier]), np.concatenate([other, later])


def find_runs(words: Words, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and period; places count from the batch's first word.

    A run is at least ``least`` words and two periods long, stays inside its text, and no neighbouring word continues it.
    """
    n = len(words.hash)
    text, hashes = words.text_of(), span_hasher(words.hash)
    begin, end = words.first[text], words.first[text + 1]
    start = length = period = np.zeros(0, np.int64)
    place, low, high, seed = np.arange(n), 1, least, (least + 1) // 2
    while True:
        # a seed without an equal one cannot begin a longer seed that has one, so later classes look at few places
        place = place[place + seed <= end[place]]
        key = mix(hashes(place, place + seed) + text[place].astype(U64))
        order = np.argsort(key, kind="stable")
        key, place = key[order], place[order]
        fresh = np.append(True, key[1:] != key[:-1])[: len(key)]
        group = np.cumsum(fresh) - 1
        several = (np.bincount(group) > 1)[group]
        place, group = place[several], group[several]
        if not len(place):
            break
        short = (2 * period <= seed) & (length >= seed)
        depth, edge = np.zeros(n + 1, np.int64), np.zeros(n + 1, bool)
        np.add.at(depth, start[short] + 1, 1)
        np.add.at(depth, np.maximum(start[short] + length[short] - seed, start[short] + 1), -1)
        edge[start[short]] = edge[(start + length)[short] - seed] = True
        one, other = _seed_pairs(place, group, np.cumsum(depth)[place] > 0, edge[place], low, high, n + 1)
        diagonal = np.unique((other - one) * (n + 1) + one)
        diagonal = diagonal[np.append(True, diagonal[1:] != diagonal[:-1] + 1)[: len(diagonal)]]
        lag, one = diagonal // (n + 1), diagonal % (n + 1)
        right = _agreeing(lambda size: hashes(one, one + size) == hashes(one + lag, one + lag + size), end[one] - one - lag)
        left = _agreeing(lambda size: hashes(one - size, one) == hashes(one + lag - size, one + lag), one - begin[one])
        whole = left + right + lag
        good = whole >= np.maximum(least, 2 * lag)
        start, length, period = (np.concatenate(pair) for pair in ((start, (one - left)[good]), (length, whole[good]), (period, lag[good])))
        # a multiple of a period spans the same words, so of each span the smallest period counts
        order = np.lexsort((period, length, start))
        start, length, period = start[order], length[order], period[order]
        first = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
        start, length, period = start[first], length[first], period[first]
        low, high, seed = high, 2 * high, high
        place = np.sort(place)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def with_periodic_runs(docs: DataFrame, *, text_column: str = "text", least: int = 12) -> DataFrame:
    """Add ``runs`` (a list of ``start, length, period`` in words, by start and period) and ``collapsed``.

    ``collapsed`` is the text with each run cut down to its first period: a word goes if any run holds it after that; the
    other words are joined by one space. Words are runs of characters other than ASCII white space. All rows and other columns
    are kept, but for existing ones with the two new names. Null and empty texts have no runs and collapse to an empty text.
    """
    docs = docs.drop("runs", "collapsed")
    names = docs.columns
    run = F.struct(*(F.lit(0).cast("long").alias(f.name) for f in _RUN))
    schema = docs.select("*", F.array(run).alias("runs"), F.lit("").alias("collapsed")).schema

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, text_column):
            words = words_of(batch.column(text_column), NOT_SPACE)
            start, length, period = find_runs(words, least)
            change = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
            data, at = spaced(words, kept)
            texts = pc.utf8_rtrim(strings(data, at[np.searchsorted(kept, words.first)]), " ")
            own = start - words.first[np.searchsorted(words.first, start, "right") - 1]
            runs = pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in (own, length, period)], fields=list(_RUN))
            lists = pa.ListArray.from_arrays(np.searchsorted(start, words.first).astype(np.int32), runs)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), lists, texts], [*names, "runs", "collapsed"])

    return docs.mapInArrow(found, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """For each document (``doc_id, text``) how many runs it has, the longest one, and hashes of all runs and of the collapsed text.

    Of equally long runs the first one counts, then the one of smaller period; ``exponent_milli`` is how often its period fits, in thousandths.
    """

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    found = with_periodic_runs(docs.select("doc_id", "text")).select("doc_id", "collapsed", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), digest(lines).alias("runs_sha256"))
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        "runs_sha256", digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
