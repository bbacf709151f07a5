"""Pack documents into training sequences of a fixed number of tokens with as little room left as possible.

Where a piece may go depends on its length alone, so the packing is planned on the number of pieces of
each length, a table of at most ``capacity`` rows however large the corpus is. Spark counts the
lengths, one short loop plans runs of equal sequences, and Spark then deals the pieces to the runs.

*Large pieces*, over a third of the capacity, fit at most two to a sequence: from the longest down,
each is matched with the longest other one that still fits. *Smaller pieces* then go, from the longest
down, where the least room is left that holds them.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.store import in_chunks, stored
from rowsmith.llm.tokens import encoder
from rowsmith.sources.work import read_table

#: Pieces of one length that are numbered together.
GROUP_ROWS = 100_000


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first_piece, each, first_sequence, offset)`` in order.

    From ``first_piece`` on, the pieces of that length lie ``each`` to a sequence, from ``first_sequence``
    and ``offset`` on, until the next run of that length.
    """
    left, dealt, runs, sequences = dict(counts), defaultdict(int), [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: (first sequence, how many)
    gaps: list[int] = []

    def place(length: int, pieces: int, each: int, first: int, offset: int) -> None:
        runs.append((length, dealt[length], each, first, offset))
        dealt[length] += pieces
        left[length] -= pieces

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            if not room[gap]:
                insort(gaps, gap)
            room[gap].append((first, many))

    large = sorted(length for length in counts if 3 * length > capacity)
    while large:
        longest = large[-1]
        if not left[longest]:
            large.pop()
            continue
        at = bisect_left(large, capacity - longest + 1) - 1
        while at >= 0 and left[large[at]] < 1 + (large[at] == longest):
            if not left[large[at]]:
                large.pop(at)
            at -= 1
        partner = large[at] if at >= 0 else 0
        many = left[longest] if not partner else left[longest] // 2 if partner == longest else min(left[longest], left[partner])
        place(longest, many, 1, sequences, 0)
        if partner:
            place(partner, many, 1, sequences, longest)
        leave(capacity - longest - partner, sequences, many)
        sequences += many

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                many = -(-left[length] // (capacity // length))
                leave(capacity, sequences, many)
                sequences += many
                continue
            gap = gaps[at]
            first, many = room[gap].pop()
            if not room[gap]:
                gaps.pop(at)
            each = gap // length
            full = min(many, left[length] // each)
            if full:
                place(length, full * each, each, first, capacity - gap)
                leave(gap - each * length, first, full)
            else:
                full, last = 1, left[length]
                place(length, last, last, first, capacity - gap)
                leave(gap - last * length, first, 1)
            leave(gap, first + full, many - full)
    return runs


def pack(pieces: DataFrame, capacity: int, length_column: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row: which sequence of ``capacity`` tokens it goes to, and where.

    Sequences are filled from offset 0 without gaps. Lengths must be from 1 to ``capacity``; the job fails
    on any other, null included. All columns are kept, but for existing ones with the two new names.
    ``pieces`` is read three times, so pass a stored table. Equal rows are placed one by one.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = F.col(length_column)
    counts = {row[0]: row[1] for row in pieces.groupBy(length).count().collect()}  # at most ``capacity`` rows, checked here
    if wrong := [n for n in counts if n is None or not 0 < n <= capacity][:5]:
        raise ValueError(f"lengths must be from 1 to {capacity}, not {wrong}")
    runs = sorted(plan_sequences(counts, capacity))
    # a run is looked up by (length, number of the piece), as one integer
    keys = np.array([n << 44 | first for n, first, *_ in runs], np.int64)
    table = np.array(runs, np.int64).reshape(-1, 5)

    # number the pieces of each length: groups of bounded size, and a running total over the groups
    names = {"part": "__part", "before": "__before", "nth": "__nth"}
    parts = max(1, sum(counts.values()) // GROUP_ROWS)
    split = pieces.withColumn(names["part"], F.pmod(F.xxhash64(*pieces.columns), F.lit(parts)))
    by = [length_column, names["part"]]
    totals = split.groupBy(*by).count().select(
        *by, (F.sum("count").over(Window.partitionBy(length_column).orderBy(names["part"])) - F.col("count")).alias(names["before"])
    )
    numbered = split.withColumn(names["nth"], F.row_number().over(Window.partitionBy(*by).orderBy(*pieces.columns)) - 1).join(totals, by)
    numbered = numbered.select(*pieces.columns, (F.col(names["nth"]) + F.col(names["before"])).cast("long").alias(names["nth"]))

    kept, nth_column = pieces.columns, names["nth"]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, nth = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (length_column, nth_column))
            _, first, each, sequence, offset = table[np.searchsorted(keys, size << 44 | nth, "right") - 1].T
            turn, place = np.divmod(nth - first, each)
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence + turn), pa.array(offset + place * size)], [*kept, "sequence_id", "offset"])

    return numbered.mapInArrow(placed, pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema)


def token_pieces(
    docs: DataFrame, ranks_path: str, *, capacity: int, id_column: str = "doc_id", text_column: str = "text", end_id: int = 0, special: dict[str, int] | None = None
) -> DataFrame:
    """Cut the tokens of each document into pieces of ``capacity``; only the first piece may be shorter.

    A document is the ids of its text and ``end_id``; a null text counts as empty. Returns ``id_column,
    piece, start, length, ids``: ``start`` is the number of the document's ids before the piece, ``ids``
    holds little-endian unsigned 32-bit integers. ``ranks_path`` names a .tiktoken file that the
    submitting process can read.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    special = {"<|endoftext|>": 50256} if special is None else special
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value, special)
        for batch in in_chunks(batches, "text"):
            rows = []
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text or "") + end
                size = len(ids) // 4
                edges = [0, *range(size % capacity or capacity, size + 1, capacity)]
                rows += [(key, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            columns = zip(("id", "piece", "start", "length", "ids"), zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))
            yield pa.RecordBatch.from_pydict({name: pa.array(values, kind) for name, values, kind in columns})

    chosen = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return chosen.mapInArrow(cut, "id long, piece int, start long, length long, ids binary").withColumnRenamed("id", id_column)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048) -> DataFrame:
    """Token pieces of ``docs`` (``doc_id``, ``text``) with their place in the packed sequences, and a checksum of their ids."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(docs, ranks, capacity=capacity).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(pieces, "token_pieces"), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"))
