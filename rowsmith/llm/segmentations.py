"""Sampled SentencePiece segmentations of texts, and their lossless decoding.

Training on varied segmentations makes a model robust. For every text one segmentation is drawn from all that the
vocabulary allows, each as likely as the product of its pieces' weights. Forward filtering sums the weights of all ways
to reach each character; backward sampling then draws the last piece, the one before it, and so on.

No piece reaches across the start of a word, so the lattice falls into words. Distinct words of a batch are filtered
once, all together; then all their occurrences are sampled together, a piece at a time. The random numbers are hashes
of the row's key and the place in its text, so a text gets the same segmentation however the job is split or retried.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.store import in_chunks
from rowsmith.llm.words import U64, mix, ranges, span_hashes
from rowsmith.sources.work import read_table

SPACE = 0x2581  # the character that stands for a space in pieces
LITERAL = 0x110000  # that character in a text, which is spelled in bytes
UNKNOWN = -30.0  # log weight of a character that is spelled in bytes
CHUNK = 1 << 20
FILTER = U64((1 << 20) - 1)


@dataclass
class Vocabulary:
    """Pieces by the hash of their characters, with log weights; the UTF-8 bytes of every id; the id of byte 0;
    which low bits of hashes occur."""

    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    longest: int
    characters: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    byte_zero: int
    filter: np.ndarray


def read_vocabulary(model: bytes, smoothing: float = 1.0) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    Unigram scores are log probabilities. BPE scores are ranks, and the piece of rank ``r`` weighs ``1 / (r + 2)``.
    Log weights are multiplied by ``smoothing``: below 1 rare pieces come more often.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    everything = range(processor.get_piece_size())
    plain = [i for i in everything if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))]
    codes = [np.frombuffer(processor.id_to_piece(i).encode("utf-32-le"), np.uint32) for i in plain]
    ends = np.cumsum([len(c) for c in codes])
    flat = np.concatenate(codes)
    hashes = span_hashes(mix(flat.astype(U64)), ends - [len(c) for c in codes], ends)
    scores = np.array([processor.get_score(i) for i in plain])
    weights = smoothing * (-np.log(2 - scores) if (scores == np.round(scores)).all() else scores)
    order = np.argsort(hashes)
    texts = [b""] * len(everything)  # control pieces stand for nothing
    for i in plain:
        texts[i] = processor.id_to_piece(i).replace(chr(SPACE), " ").encode()
    for i in filter(processor.is_byte, everything):
        texts[i] = bytes([int(processor.id_to_piece(i)[3:5], 16)])
    known = np.zeros(int(FILTER) + 1, bool)
    known[hashes & FILTER] = True
    return Vocabulary(
        hashes[order], np.array(plain)[order], weights[order], max(map(len, codes)), np.unique(flat), np.frombuffer(b"".join(texts), np.uint8),
        np.concatenate([[0], np.cumsum([len(t) for t in texts])]), next(i for i in everything if processor.is_byte(i)), known,
    )


def sample_pieces(keys: np.ndarray, texts: list[str], words: Vocabulary, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of one sampled segmentation of each text, one text after the other, and where each starts."""
    codes = [np.frombuffer((" " + t if t else "").encode("utf-32-le"), np.uint32) for t in texts]
    text_start = np.concatenate([[0], np.cumsum([len(c) for c in codes])]).astype(np.int64)
    code = np.concatenate(codes).astype(np.int64) if codes else np.zeros(0, np.int64)
    if not len(code):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    code = np.where(code == SPACE, LITERAL, np.where(code == 32, SPACE, code))

    # words start at a space after another character, and a character outside all pieces is a word of its own
    alone = ~np.isin(code, words.characters)
    begins = (code == SPACE) | alone
    begins[1:] = (begins[1:] & ~((code[1:] == SPACE) & (code[:-1] == SPACE))) | alone[:-1]
    begins[text_start[:-1][np.diff(text_start) > 0]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(code))
    _, example, kind = np.unique(span_hashes(mix(code.astype(U64)), start, end), return_index=True, return_inverse=True)

    # the lattice of all distinct words: a node before each character and one at the end
    length = (end - start)[example]
    flat = code[ranges(start[example], length)]
    stop = np.repeat(np.cumsum(length), length)
    place = np.arange(len(flat))
    node = place + np.repeat(np.arange(len(length)), length)
    first_node = np.cumsum(length + 1) - length - 1
    value, edges = mix(flat.astype(U64)), []
    for size in range(1, words.longest + 1):
        here = place[place + size <= stop]
        hashes = span_hashes(value, here, here + size)
        if size > 1:  # most strings are no piece, which a small table of hashes tells
            maybe = words.filter[hashes & FILTER]
            here, hashes = here[maybe], hashes[maybe]
        at = np.minimum(np.searchsorted(words.hashes, hashes), len(words.hashes) - 1)
        known = words.hashes[at] == hashes
        edges.append((node[here[known]], node[here[known]] + size, words.ids[at[known]], words.weights[at[known]]))
        if size == 1:
            spelled = here[~known]
            edges.append((node[spelled], node[spelled] + 1, -1 - flat[spelled], np.full(len(spelled), UNKNOWN)))
    source, target, piece, weight = (np.concatenate(column) for column in zip(*edges))
    depth = target - np.repeat(first_node, length + 1)[target]
    order = np.lexsort((target, depth))
    source, target, piece, weight, depth = source[order], target[order], piece[order], weight[order], depth[order]

    # forward: log of the summed weights of all ways to each node, one depth after the other
    reached = np.zeros(len(flat) + len(length))
    chance = np.empty(len(source))
    cuts = np.searchsorted(depth, np.arange(1, depth[-1] + 2))
    for low, high in zip(cuts[:-1], cuts[1:]):
        score = reached[source[low:high]] + weight[low:high]
        heads = np.flatnonzero(np.diff(target[low:high], prepend=-1))
        best = np.maximum.reduceat(score, heads)
        counts = np.diff(np.append(heads, high - low))
        share = np.exp(score - np.repeat(best, counts))
        total = np.add.reduceat(share, heads)
        reached[target[low:high][heads]] = best + np.log(total)
        chance[low:high] = share / np.repeat(total, counts)

    # backward: draw the piece that ends at a node, for all words of all texts at once
    order = np.argsort(target, kind="stable")
    source, target, piece, chance = source[order], target[order], piece[order], chance[order]
    first_edge = np.searchsorted(target, np.arange(len(reached) + 1))
    running = np.concatenate([[0], np.cumsum(chance)])
    text = np.searchsorted(text_start, start, "right") - 1
    stream = mix(keys.astype(np.int64).view(U64) ^ U64(seed))[text]
    active, at, drawn = np.arange(len(start)), (first_node + length)[kind], []
    while len(active):
        left = end[active] - text_start[text[active]] - ((first_node + length)[kind[active]] - at)  # characters of the text up to here
        dice = (mix(stream[active] + left.astype(U64) * U64(0x9E3779B97F4A7C15)) >> U64(11)).astype(float) * 2.0**-53
        low, high = first_edge[at], first_edge[at + 1]
        wanted, edge = running[low] + dice * (running[high] - running[low]), low
        behind = np.flatnonzero((running[edge + 1] <= wanted) & (edge + 1 < high))
        while len(behind):  # a node has a few edges
            edge[behind] += 1
            behind = behind[(running[edge[behind] + 1] <= wanted[behind]) & (edge[behind] + 1 < high[behind])]
        drawn.append((active, piece[edge]))
        at = source[edge]
        more = at != first_node[kind[active]]
        active, at = active[more], at[more]

    word = np.concatenate([a for a, _ in drawn])[::-1]
    order = np.argsort(word, kind="stable")
    chosen, word = np.concatenate([p for _, p in drawn])[::-1][order], word[order]
    spelled = np.flatnonzero(chosen < 0)
    letters = -1 - chosen[spelled]
    letters = np.where(letters == LITERAL, SPACE, letters)
    sizes = np.ones(len(chosen), np.int64)
    sizes[spelled] += (letters > 0x7F).astype(int) + (letters > 0x7FF) + (letters > 0xFFFF)
    first = np.cumsum(sizes) - sizes
    ids = np.empty(int(sizes.sum()), np.int32)
    ids[first[chosen >= 0]] = chosen[chosen >= 0]
    raw = letters.astype("<u4").tobytes().decode("utf-32-le").encode()
    ids[ranges(first[spelled], sizes[spelled])] = np.frombuffer(raw, np.uint8).astype(np.int32) + words.byte_zero
    return ids, np.append(first, len(ids))[np.searchsorted(text[word], np.arange(len(texts) + 1))]


def decode_pieces(ids: np.ndarray, first: np.ndarray, words: Vocabulary) -> list[str]:
    """The texts that lists of ids stand for."""
    sizes = np.diff(words.starts)[ids]
    data = words.data[ranges(words.starts[:-1][ids], sizes)].tobytes()
    edges = np.concatenate([[0], np.cumsum(sizes)])[first].tolist()
    return [data[a + 1 : b].decode() for a, b in zip(edges, edges[1:])]  # without the space before the first word


def sample_segmentations(docs: DataFrame, model_path: str, *, key_column: str = "doc_id", text_column: str = "text", seed: int = 0, smoothing: float = 1.0) -> DataFrame:
    """One sampled segmentation of each text, and whether decoding gives the text back.

    Returns ``key_column, ids`` (array of int)``, lossless``. Null and empty texts have no ids. Rows of the same key and text
    get the same ids; a null key counts as 0. ``model_path`` is read by the submitting process. Other columns are ignored.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = read_vocabulary(model.value, smoothing)
        for batch in in_chunks(batches, "text", CHUNK):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            ids, first = sample_pieces(batch.column("key").fill_null(0).to_numpy(), texts, words, seed)
            same = [a == b for a, b in zip(texts, decode_pieces(ids, first, words))]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(first.astype(np.int32), pa.array(ids)), pa.array(same, pa.bool_())], ["key", "ids", "lossless"])

    chosen = docs.select(F.col(key_column).cast("long").alias("key"), F.col(text_column).cast("string").alias("text"))
    return chosen.mapInArrow(sampled, "key long, ids array<int>, lossless boolean").withColumnRenamed("key", key_column)


def sampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return sample_segmentations(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
