"""Near-duplicate documents: fast similarity sketches, banding, and exact confirmation.

1. Documents with the same set of shingles are one *text*; only its smallest id goes on.
2. Each text gets a sketch of ``bands * rows`` coordinates. In round after round all its shingles are
   thrown into hashed bins, and a bin keeps the first round's smallest shingle; after as many rounds as
   bins, round by round a fixed bin takes the smallest shingle. So every coordinate is filled, and two
   sketches agree in a coordinate with a probability that is the sets' similarity.
3. Texts that agree in all rows of a band share a bucket. Two texts of similarity 0.8 miss all 32 bands
   of 4 rows with a probability of 5e-8.
4. In each bucket the text that shares most with others is the hub; every other text is compared with it on
   full sets. Most groups of copies hang together after that. Where the texts around a hub still form several
   components, those outside the largest one are held against all others, in blocks, so no link
   between components is lost. Only links leave a block, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.components import connected
from rowsmith.llm.store import in_chunks, stored
from rowsmith.llm.words import NOT_SPACE, U64, mix, ranges, run_hashes, whole_hashes, words_of
from rowsmith.sources.work import read_table

#: Texts outside the largest component that are compared at once, with up to eight times as many others.
BLOCK = 500
#: Shingles that each side of a block has at most on average, 16 MB, so that blocks of long texts hold fewer of them.
BLOCK_SHINGLES = 2_000_000


def shingles(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and where each text starts.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text with fewer
    words than a shingle has its whole word sequence as its only one; a text without words has none.
    """
    words = words_of(texts, NOT_SPACE, fold_case=True)
    sizes = np.diff(words.first)
    count = np.where(sizes >= words_each, sizes - words_each + 1, 0)
    value = run_hashes(words.hash, words_each)[ranges(words.first[:-1], count)]
    text = np.repeat(np.arange(len(sizes)), count)
    short = np.flatnonzero((sizes > 0) & (sizes < words_each))
    value = np.concatenate([value, whole_hashes(words.hash, words.first)[short]])
    text = np.concatenate([text, short])
    order = np.argsort(value)
    order = order[np.argsort(text[order], kind="stable")]
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], np.searchsorted(text[new], np.arange(len(sizes) + 1))


def sketches(values: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """A row of ``size`` coordinates for each set; sets without members keep the largest value everywhere."""
    n = len(first) - 1
    empty = U64(2**64 - 1)
    sketch = np.full(n * size, empty)
    active = np.flatnonzero(np.diff(first))
    for turn in range(2 * size):
        lengths = first[active + 1] - first[active]
        hashes = mix(values[ranges(first[active], lengths)] + U64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        chosen = hashes % U64(size) if turn < size else np.full(len(hashes), turn - size, U64)
        np.minimum.at(sketch, np.repeat(active, lengths) * size + chosen.astype(np.int64), (U64(turn) << U64(48)) | (hashes >> U64(16)))
        active = active[(sketch.reshape(n, size)[active] == empty).any(axis=1)]
        if not len(active):
            break
    return sketch.reshape(n, size)


def linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` % of their union."""
    both = np.sort(np.concatenate([x, y]), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def near_duplicate_groups(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", words_each: int = 5, percent: int = 80, bands: int = 32, rows: int = 4
) -> DataFrame:
    """Group documents linked by ``100 * intersection >= percent * union`` of their shingle sets.

    Returns a row for each document: ``id_column, n_shingles, component_id`` (the smallest id it reaches,
    its own included) and ``kept`` (whether that is its own id). Chains of links join.

    A document with a null or wordless text is linked with nothing. One of null id is a component of
    its own, with null as ``component_id``, and is kept. Rows that repeat an id share one fate. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            values, first = shingles(batch.column("text"), words_each)
            sketch = sketches(values, first, bands * rows).reshape(-1, rows)
            keys = run_hashes(sketch.ravel(), rows)[::rows] if len(sketch) else np.zeros(0, U64)
            keys = mix(keys + np.tile(np.arange(bands, dtype=U64), len(first) - 1))
            lists = pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, bands, dtype=np.int32), pa.array(keys.view(np.int64)))
            same = [pa.array(whole_hashes(mix(values + U64(seed)), first).view(np.int64)) for seed in (1, 2)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(first).astype(np.int64)), *same, lists], ["id", "n", "set1", "set2", "keys"])

    seen = stored(docs.mapInArrow(sketched, "id long, n long, set1 long, set2 long, keys array<long>"), "sketches")
    sets = ["set1", "set2", "n"]
    leaders = seen.where("n > 0 and id is not null").groupBy(*sets).agg(F.min("id").alias("text_id"))
    keyed = seen.join(leaders.select(F.col("text_id").alias("id")), "id", "left_semi").select("id", "n", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = stored(keyed.join(shared, "key"), "buckets")

    # the set of each text that shares a bucket, sorted, as bytes
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            values, first = shingles(batch.column("text"), words_each)
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer((first * 8).astype(np.int64)), pa.py_buffer(values)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), data.cast(pa.binary())], ["id", "shingles"])

    texts = stored(docs.join(buckets.select("id").distinct(), "id", "left_semi").mapInArrow(full_sets, "id long, shingles binary"), "shingle_sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs that are links, by their full sets."""

        def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = []
                for one, other in zip(batch.column("sa"), batch.column("sb")):
                    keep.append(linked(np.frombuffer(one.as_buffer(), U64), np.frombuffer(other.as_buffer(), U64), percent))
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

        first, second = texts.toDF("a", "sa"), texts.toDF("b", "sb")
        return pairs.join(first, "a").join(second, "b").select("a", "b", "sa", "sb").mapInArrow(similar, "a long, b long")

    # a set of n shingles is never linked with one of fewer than percent % of n
    sizes_fit = F.expr(f"100 * least(n, m) >= {percent} * greatest(n, m)")
    weight = buckets.groupBy("id").agg(F.sum("members").alias("weight"))
    hubs = buckets.join(weight, "id").groupBy("key").agg(F.max(F.struct("weight", -F.col("id"), F.col("n").alias("m"))).alias("hub"))
    stars = buckets.join(hubs, "key").select(F.greatest("id", -F.col("hub.col2")).alias("a"), F.least("id", -F.col("hub.col2")).alias("b"), "n", F.col("hub.m").alias("m"))
    links = stored(confirmed(stars.where("a <> b").where(sizes_fit).select("a", "b").distinct()), "confirmed")
    joined = connected(links)

    # groups around a hub that still hold several components: the texts outside the largest one against all others
    members = stored(buckets.join(hubs, "key").select((-F.col("hub.col2")).alias("hub"), "id", "n").distinct().join(joined, "id", "left").withColumn("component", F.coalesce("component", "id")), "placed")
    parts = members.groupBy("hub", "component").agg(F.count("*").alias("size"), F.sum("n").alias("shingles"))
    parts = parts.groupBy("hub").agg(F.max(F.struct("size", "component", "shingles")).alias("top"), F.sum("size").alias("size"), F.sum("shingles").alias("shingles"), F.count("*").alias("parts"))
    down = F.greatest((F.col("size") - F.col("top.size")) / BLOCK, (F.col("shingles") - F.col("top.shingles")) / BLOCK_SHINGLES)
    across = F.greatest(F.col("size") / (8 * BLOCK), F.col("shingles") / BLOCK_SHINGLES)
    split = members.drop("n").join(parts.where("parts > 1").select("hub", F.col("top.component").alias("top"), F.ceil(down).alias("rows"), F.ceil(across).alias("columns")), "hub").join(texts, "id")
    place = F.xxhash64("id")
    asking = split.where("component <> top").withColumns({"asks": F.lit(True), "row": F.pmod(place, "rows"), "column": F.explode(F.sequence(F.lit(0), F.col("columns") - 1))})
    asked = split.withColumns({"asks": F.lit(False), "row": F.explode(F.sequence(F.lit(0), F.col("rows") - 1)), "column": F.pmod(place, "columns")})
    wanted = ["hub", "row", "column", "asks", "id", "component", "shingles"]

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        sets = [np.frombuffer(x.as_buffer(), U64) for x in block.column("shingles")]
        first = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)
        sketch = sketches(np.concatenate(sets), first, bands * rows)
        asks, ids, component = (block.column(c).to_numpy() for c in ("asks", "id", "component"))
        others, found = np.flatnonzero(~asks), []
        for i in np.flatnonzero(asks):
            # sketches tell apart what is far below the threshold; the full sets decide the rest
            likely = (sketch[others] == sketch[i]).mean(axis=1) >= percent / 100 - 0.2
            for j in others[likely & (component[others] != component[i])]:
                if linked(sets[i], sets[j], percent):
                    found.append((ids[i], ids[j]))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    more = asking.select(*wanted).union(asked.select(*wanted)).groupBy("hub", "row", "column").applyInArrow(compare, "a long, b long")
    components = connected(links.union(more)).withColumnRenamed("id", "text_id")

    return (
        seen.drop("keys").join(leaders, sets, "left").join(components, "text_id", "left")
        .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "text_id", "id")).alias("component_id"))
        .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words and a similarity of 0.8."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"), words_each=4)
