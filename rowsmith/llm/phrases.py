"""Collocations: phrases that stand together more often than their parts do elsewhere.

Phrases are counted level by level, first words, then pairs and so on. A phrase can only be frequent if its two parts one word
shorter are (Apriori), so each level looks at the places where the level before found frequent phrases.

* Phrases that one piece of the corpus already holds often enough are frequent for sure. A bounded number of them forms a *trie*, broadcast as
  a double array: the child of state ``s`` by word ``w`` is slot ``base[s] + w``, if ``check`` names ``s`` there. The states of
  all places of a batch advance together, one word at a time, and each task sums how often each phrase was accepted.
* All other phrases are counted by grouping. A *sieve* of fixed size, a bit for each hash of a frequent phrase of the
  level before, drops most places that cannot matter; a wrong bit costs a row, not a result.

So counts are exact for every phrase, memory does not grow with the corpus, and the phrases that would make hot groups are summed before
the shuffle. Words are told apart by 64-bit hashes inside a task and by their letters in the counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.store import in_chunks, stored
from rowsmith.llm.words import U64, Words, bytes_except, mix, span_hasher, spaced, strings, words_of
from rowsmith.sources.work import read_table

_BREAKS = b".,;:!?\n\v\f\r"
_WORD, _BREAK = bytes_except(b" \t" + _BREAKS), ~bytes_except(_BREAKS)
#: While it is counted, a phrase is one text with its language: ``lang``, a tab, and the words.
_COUNTS = "term string, n long"
#: Bits of the sieve: 8 MB.
SIEVE = 1 << 26
_BUCKET = 8 * 4096


@dataclass
class Trie:
    """Phrases as a double array; state 0 is the start, and ``accepts`` gives the number of the phrase that ends in a state, or -1."""

    vocabulary: np.ndarray
    base: np.ndarray
    check: np.ndarray
    accepts: np.ndarray

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word in the vocabulary, -1 for others."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def advance(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The next state of every place, -1 where the trie goes no further."""
        slot = np.where((state >= 0) & (symbol >= 0), self.base[state] + symbol, 0)
        return np.where((slot > 0) & (self.check[slot] == state), slot, -1)


def build_trie(words: np.ndarray, sizes: np.ndarray) -> Trie:
    """The trie of distinct phrases, given the hashes of all their words, one phrase after the other, and how many each has."""
    vocabulary, symbol = np.unique(words, return_inverse=True)
    first = np.cumsum(sizes) - sizes
    # a base is below ``room``, so every slot that a state can ask for exists
    room = 4 * len(words) + len(vocabulary) + 2
    base, check, accepts = (np.full(room + len(vocabulary), fill, np.int64) for fill in (0, -1, -1))
    free = np.ones(room + len(vocabulary), bool)
    free[0] = False
    state, row = np.zeros(len(sizes), np.int64), np.arange(len(sizes))
    luck = np.random.default_rng(0)
    for depth in range(int(sizes.max(initial=0))):
        row = row[sizes[row] > depth]
        edge, which = np.unique(np.stack([state[row], symbol[first[row] + depth]]), axis=1, return_inverse=True)
        parent, start, count = np.unique(edge[0], return_index=True, return_counts=True)
        for node in np.argsort(-count, kind="stable")[: np.count_nonzero(count > 1)].tolist():  # states with many children find room first
            children = edge[1][start[node] : start[node] + count[node]]
            tried = np.ones(1, np.int64)
            while not (fits := free[tried[:, None] + children].all(axis=1)).any():
                tried = luck.integers(1, room, 16)
            base[parent[node]] = tried[fits.argmax()]
            free[base[parent[node]] + children] = False
        single = count == 1
        child = edge[1][start[single]]
        open_slots = np.flatnonzero(free[len(vocabulary) : room])[: len(child)] + len(vocabulary)  # so that no base is negative
        base[parent[single]] = open_slots - child
        free[open_slots] = False
        slots = base[edge[0]] + edge[1]
        check[slots] = edge[0]
        state[row] = slots[which.reshape(-1)]
        done = row[sizes[row] == depth + 1]
        accepts[state[done]] = done
    return Trie(vocabulary, *(part.astype(np.int32) for part in (base, check, accepts)))


class _Places:
    """Words of a batch by language, with the places where phrases can stand."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = words_of(batch.column("text"), _WORD, fold_case=True)
        langs = batch.column("lang").dictionary_encode()
        self.names, code = langs.dictionary, langs.indices.to_numpy(zero_copy_only=False)
        salt = np.array([zlib.crc32(name.encode()) for name in self.names.to_pylist()] or [0], U64)
        text = self.words.text_of()
        self.lang = code[text]
        #: Hash of each word in its language.
        self.hash = mix(self.words.hash + salt[self.lang]) if len(text) else self.words.hash
        self.key = span_hasher(self.hash)
        breaks = np.concatenate([[0], np.cumsum(_BREAK[self.words.data])])
        apart = (text[1:] != text[:-1]) | (breaks[self.words.start[1:]] != breaks[self.words.end[:-1]])
        self.piece = np.concatenate([[0], np.cumsum(apart)])[: len(text)]
        #: Each word with a space behind it.
        self.spelled = strings(*spaced(self.words, np.arange(len(text))))

    def phrases(self, size: int) -> np.ndarray:
        """First words of all phrases of ``size`` words."""
        last = len(self.piece) - size + 1
        return np.flatnonzero(self.piece[:last] == self.piece[size - 1 :]) if last > 0 else np.zeros(0, np.int64)

    def counts(self, first: np.ndarray, size: int, least: int = 1) -> pa.RecordBatch:
        """A row for each phrase that starts at ``least`` of the places ``first`` or more."""
        _, one, n = np.unique(self.key(first, first + size), return_index=True, return_counts=True)
        one, n = first[one[n >= least]], n[n >= least]
        text = pc.utf8_rtrim(pc.binary_join_element_wise(*(self.spelled.take(pa.array(one + i)) for i in range(size)), ""), " ")
        return _rows(self.names.take(pa.array(self.lang[one])), text, n)


def _rows(lang: pa.Array, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pc.binary_join_element_wise(lang, phrase, "\t"), pa.array(n.astype(np.int64))], ["term", "n"])


def _sieve(frequent: DataFrame) -> np.ndarray:
    """A bit for the hash of each phrase of ``frequent``, in ``SIEVE`` bits however many there are."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _Places(batch)
            yield pa.RecordBatch.from_arrays([pa.array(places.key(places.words.first[:-1], places.words.first[1:]).view(np.int64) % SIEVE)], ["bit"])

    keys = frequent.select("lang", F.col("phrase").alias("text")).mapInArrow(bits, "bit long")
    parts = keys.groupBy(F.floor(F.col("bit") / _BUCKET).alias("part")).agg(F.bitmap_construct_agg(F.col("bit") % _BUCKET).alias("bits")).collect()
    sieve = np.zeros(SIEVE // 8, np.uint8)
    for part, bits in parts:
        sieve[part * 4096 : (part + 1) * 4096] = np.frombuffer(bits, np.uint8)
    return sieve


def count_phrases(docs: DataFrame, *, longest: int = 3, least: int = 10, trie_size: int = 100_000) -> DataFrame:
    """How often each phrase of up to ``longest`` words stands in the texts of each language, as ``lang, size, phrase, n``, from ``least`` on.

    ``docs`` has ``lang`` (null counts as ``und``) and ``text`` (null counts as empty). A-Z become lower case. Phrases do not reach over any of ``.,;:!?`` or a
    line break; words in them are joined by one space. Overlapping occurrences all count. A row of size 0 for each language with a word counts all its words.
    ``trie_size`` bounds the phrases that are counted by the trie; it has no effect on the result.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    context = docs.sparkSession.sparkContext

    def first_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            places = _Places(batch)
            yield places.counts(places.phrases(1), 1)
            total = np.bincount(places.lang, minlength=len(places.names))
            yield _rows(places.names, pa.array([""] * len(total), pa.string()), total)
            for size in range(2, longest + 1):  # frequent in this piece alone, so frequent in all
                yield places.counts(places.phrases(size), size, least)

    def summed(rows: DataFrame, name: str) -> DataFrame:
        phrase = F.substring_index("term", "\t", -1)
        size = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))
        rows = rows.groupBy("term").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.endswith("term", F.lit("\t")) & (F.col("n") > 0))
        return stored(rows.select(F.left("term", F.length("term") - F.length(phrase) - 1).alias("lang"), size.alias("size"), phrase.alias("phrase"), "n"), name)

    level = summed(texts.mapInArrow(first_level, _COUNTS), "phrases_1")
    known = level.where("size > 1").orderBy(F.desc("n"), "phrase", "lang").limit(trie_size).toArrow()
    pieces = _Places(pa.RecordBatch.from_arrays([known.column("lang").combine_chunks(), known.column("phrase").combine_chunks()], ["lang", "text"]))
    trie = context.broadcast((build_trie(pieces.hash, np.diff(pieces.words.first)), known))
    results = [level.where("size < 2")]

    for length in range(2, longest + 1):
        sieve = context.broadcast(_sieve(results[-1].where(F.col("size") == length - 1)))

        def next_level(batches: Iterator[pa.RecordBatch], size: int = length, sieve=sieve) -> Iterator[pa.RecordBatch]:
            (states, known), bits = trie.value, sieve.value
            total = np.zeros(known.num_rows, np.int64)
            for batch in in_chunks(batches, "text"):
                places = _Places(batch)
                first, symbol = places.phrases(size), states.symbols(places.hash)
                state = np.zeros(len(first), np.int64)
                for word in range(size):
                    state = states.advance(state, symbol[first + word])
                phrase = np.where(state >= 0, states.accepts[state], -1)
                total += np.bincount(phrase[phrase >= 0], minlength=len(total))
                first = first[phrase < 0]
                both = [(places.key(part, part + size - 1).view(np.int64) % SIEVE) for part in (first, first + 1)]
                first = first[np.all([bits[bit >> 3] >> (bit & 7) & 1 for bit in both], axis=0)]
                yield places.counts(first, size)
            found = known.take(pa.array(np.flatnonzero(total)))
            yield _rows(found.column("lang").combine_chunks(), found.column("phrase").combine_chunks(), total[total > 0])

        results.append(summed(texts.mapInArrow(next_level, _COUNTS), f"phrases_{length}"))
    return reduce(DataFrame.union, results)


def collocations(counts: DataFrame, *, longest: int = 3, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language whose words keep together most, as ``lang, rank, phrase, a, l, r, n, score``.

    ``counts`` is a result of ``count_phrases``. A phrase is cut in two where its score is lowest, at the first such place: ``a`` counts the phrase, ``l`` and ``r`` its
    parts, and ``score`` is ``a * a / (l * r)`` in millionths, cut to a whole number. ``n`` counts all words of the language. A phrase is left out if a longer one holds it
    in at least ``covered_percent`` of its places. Ties go to the more frequent phrase, then to the one first in byte order.
    """

    def part(first: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", first, size), " ")

    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = phrases.select("lang", "phrase", "size", F.col("n").alias("a"), F.posexplode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(part(F.lit(1), k).alias("left"), part(k + 1, F.col("size") - k).alias("right")))).alias("k", "cut"))
    parts = counts.where("size > 0").select("lang", "phrase", "n")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.withColumn(side, F.col("cut")[side]).join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # whole numbers of up to 38 digits: exact for counts up to 10^16
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in "alr")
    cuts = cuts.withColumns({"over": a * a * F.lit(1_000_000).cast("decimal(7,0)"), "under": l * r}).withColumn("score", F.expr("over div under"))
    scored = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))

    spans = [(first, size) for size in range(2, longest) for first in range(1, longest - size + 2)]
    inner = F.array(*(F.when(F.col("size") >= F.greatest(F.lit(first + size - 1), F.lit(size + 1)), part(F.lit(first), F.lit(size))) for first, size in spans))
    longer = phrases.where("size > 2").select("lang", F.explode(F.array_compact(inner)).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest collocations of two or three words in each language of the documents."""
    return collocations(count_phrases(read_table(spark, sf_dir, "documents").select("lang", "text")))
