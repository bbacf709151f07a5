"""Passages that stand in a corpus more than once: keep the first occurrence, cut the rest.

The job groups hashes of word windows at two fixed lengths. It builds no suffix tree and returns no maximal
repeats: a word is cut if a window of fixed length around it stands earlier, and equal windows tell that
without longer matches. Below, a suffix is the text from one word on, and a prefix with several suffixes branches:

1. *Short prefixes.* Suffixes are split by a prefix of ``prefix`` words. Only one suffix per
   neighbourhood enters: of every window the suffix whose prefix has the smallest hash. Equal windows
   choose equal suffixes, so none is missed, and about one word in seven is shuffled.
   Nothing that starts with a prefix of a single suffix repeats.
2. *Long prefixes.* Below prefixes that branch, the suffixes are split again by all words of the
   window. A group with several suffixes is a repeat; its smallest suffix is the first
   occurrence.
3. *Cutting.* Each document drops the words of windows that lie below a branching prefix and are not
   the first of their group.

Every grouping is an aggregation that Spark combines before the shuffle, so a passage that a third of
all documents share costs each task one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.store import in_chunks, stored
from rowsmith.llm.words import NOT_SPACE, Words, ranges, run_hashes, words_of
from rowsmith.sources.work import read_table


def _windows(words: Words, window: int, prefix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each window inside one text, the word its chosen suffix starts at, and all prefix hashes."""
    short = run_hashes(words.hash, prefix)
    count = np.maximum(np.diff(words.first) - window + 1, 0)
    start = ranges(words.first[:-1], count)
    if not len(start):
        return start, start, short
    each = np.lib.stride_tricks.sliding_window_view(short, window - prefix + 1)
    return start, start + each.argmin(axis=1)[start], short


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(values.astype(np.int32)))


def _not_listed(at: np.ndarray, text: np.ndarray, words: Words, listed: pa.Array) -> np.ndarray:
    """Which of the words ``at`` (of texts ``text``) are absent from their text's list of word numbers."""
    known = np.zeros(len(words.start) + 1, bool)
    lists = listed.fill_null([])
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    place = np.repeat(words.first[:-1], sizes) + lists.flatten().to_numpy(zero_copy_only=False)
    # rows that repeat an id may list words that this text does not have
    known[place[place < np.repeat(words.first[1:], sizes)]] = True
    return ~known[at]


def cut_repeats(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", window: int = 20, prefix: int = 8, keep_layout: bool = False
) -> DataFrame:
    """Cut each word covered by a ``window`` of words that also starts earlier in the corpus.

    Earlier means in a document of smaller id, or further left in the same one. Words are runs of
    characters other than ASCII white space, compared as they are. Windows are judged on the input.

    Returns all columns, with the cut text in place of the text, and ``n_words`` and ``n_removed`` (in place of
    existing columns of these names). The text is the kept words joined by one space, or, with ``keep_layout``, the
    text with the cut words and the space after them taken out.

    A null text stays null and has no words; texts shorter than the window stay whole. Rows of null id
    stay whole and count for nobody. Rows that repeat an id count as one document.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    # the other columns travel as one, so the text is shuffled once for all steps
    rest = F.struct(*(F.col(c) for c in columns if c != text_column))
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"), rest.alias("rest"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            words = words_of(batch.column("text"), NOT_SPACE)
            _, chosen, short = _windows(words, window, prefix)
            chosen = np.unique(chosen)
            text = np.searchsorted(words.first, chosen, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(short[chosen].view(np.int64)), batch.column("id").take(pa.array(text)), pa.array((chosen - words.first[text]).astype(np.int32))],
                ["prefix", "id", "word"],
            )

    known = docs.select("id", "text").where("id is not null")
    leaves = (
        known.mapInArrow(suffixes, "prefix long, id long, word int")
        .groupBy("prefix")
        .agg(F.count("*").alias("n"), F.min("id").alias("id"), F.min("word").alias("word"))
        .where("n = 1")
        .groupBy("id")
        .agg(F.collect_list("word").alias("leaves"))
    )
    marked = docs.join(stored(leaves, "repeat_leaves"), "id", "left")

    def deep_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            words = words_of(batch.column("text"), NOT_SPACE)
            start, chosen, _ = _windows(words, window, prefix)
            text = np.searchsorted(words.first, start, "right") - 1
            below = _not_listed(chosen, text, words, batch.column("leaves"))
            # rows without an id are left out here, not by a filter: so both uses of ``marked`` share one shuffle
            below &= batch.column("id").is_valid().to_numpy(zero_copy_only=False)[text]
            start, text = start[below], text[below]
            if len(start):
                whole, other = run_hashes(words.hash, window), run_hashes(words.hash, window, seed=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(whole[start].view(np.int64)), pa.array(other[start].view(np.int64)), batch.column("id").take(pa.array(text)), pa.array((start - words.first[text]).astype(np.int32))],
                    ["node", "node2", "id", "word"],
                )

    firsts = (
        marked.mapInArrow(deep_suffixes, "node long, node2 long, id long, word int")
        .groupBy("node", "node2")
        .agg(F.min(F.struct("id", "word")).alias("first"))
        .groupBy(F.col("first.id").alias("id"))
        .agg(F.collect_list("first.word").alias("firsts"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            words = words_of(batch.column("text"), NOT_SPACE)
            start, chosen, _ = _windows(words, window, prefix)
            text = np.searchsorted(words.first, start, "right") - 1
            again = _not_listed(chosen, text, words, batch.column("leaves")) & _not_listed(start, text, words, batch.column("firsts"))
            again &= batch.column("id").is_valid().to_numpy(zero_copy_only=False)[text]
            edge = np.zeros(len(words.start) + 1, np.int32)
            edge[start[again]] += 1
            edge[start[again] + window] -= 1
            gone = np.cumsum(edge)[:-1] > 0
            sizes = np.diff(words.first)
            lost = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            data, ends = _kept_bytes(words, gone, keep_layout)
            valid = batch.column("text").is_valid()
            texts = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(ends), pa.py_buffer(data)).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), pc.if_else(valid, texts, None), pa.array(sizes.astype(np.int64)), pa.array(lost.astype(np.int64))],
                ["rest", "text", "n_words", "n_removed"],
            )

    schema = docs.select("rest", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    done = marked.join(firsts, "id", "left").mapInArrow(cut, schema)
    return done.select(*(F.col("text").alias(c) if c == text_column else F.col("rest")[c].alias(c) for c in columns), "n_words", "n_removed")


def _kept_bytes(words: Words, gone: np.ndarray, keep_layout: bool) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the texts without the words in ``gone``, and where each text then starts."""
    n = len(words.data)
    if keep_layout:
        following = np.append(words.start[1:], n)
        text = np.searchsorted(words.first, np.flatnonzero(gone), "right") - 1
        following = np.minimum(following[gone], words.text_start[text + 1])
        edge = np.zeros(n + 1, np.int8)
        edge[words.start[gone]] += 1
        np.add.at(edge, following, -1)
        keep, data = np.cumsum(edge, dtype=np.int8)[:-1] == 0, words.data
    else:
        edge = np.zeros(n + 1, np.int8)
        edge[words.start[~gone]] = 1
        edge[words.end[~gone]] -= 1
        keep = np.cumsum(edge, dtype=np.int8)[:-1] > 0
        data = words.data.copy()
        kept = np.flatnonzero(~gone)
        text = np.searchsorted(words.first, kept, "right") - 1
        spaced = words.end[kept[:-1]][text[:-1] == text[1:]]  # a separator follows all but a text's last word
        keep[spaced], data[spaced] = True, 32
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[words.text_start].astype(np.int64)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut repeated 20-word passages from all documents; report sizes and the hash of what is left."""
    out = cut_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
