"""Chat training texts: conversations cut into windows of a token budget, and read back.

A window is a run of whole turns. Running sums of the turns' tokens decide where it ends. From the second
window on it starts with the conversation's system turn and a limited stretch of the turns before it, so the model sees
what an answer refers to. Only answers that are new in a window are trained on, so each is a target once.

Turns are marked ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. Where a text has ``<|`` itself, also with
backslashes between the two characters, one more backslash is put between; reading takes it out again.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rowsmith.llm.store import stored
from rowsmith.llm.tokens import encoder

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_MARKED, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
WINDOW = "conv_id long, window int, text string, n_tokens long, repeated int, loss array<struct<start:int,end:int>>"
_LOSS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def escape(text: str) -> str:
    return _MARKED.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def format_turn(role: str, text: str) -> str:
    """A marked turn. A role is one line: its backslashes are doubled and line breaks become ``\\n``."""
    role = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return f"{START}{role}\n{escape(text)}{END}\n"


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted window."""

    def name(role: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))

    return [(name(role), unescape(said)) for role, said in _TURN.findall(text)]


def _windows(turns: Iterator[tuple[str, str, int]], budget: int, history: int) -> Iterator[tuple]:
    """Windows of one conversation as ``text, n_tokens, repeated, loss``, given roles, texts and tokens of its turns; holds one window at a time."""
    system: tuple[str, int] | None = None
    parts: list[tuple[str, int, int]] = []  # formatted turn, its tokens, characters of its target
    repeated = used = 0

    def window() -> tuple:
        loss, at = [], 0
        for n, (text, _, target) in enumerate(parts):
            if n >= repeated and target >= 0:
                end = at + len(text) - len(END) - 1
                loss.append({"start": end - target, "end": end})
            at += len(text)
        return "".join(p[0] for p in parts), used, repeated, loss

    for role, said, tokens in turns:
        text = format_turn(role, said)
        if len(parts) > repeated and used + tokens > budget:
            yield window()
            kept: list[tuple[str, int, int]] = []
            room = min(history, budget - tokens - (system[1] if system else 0))
            for part in reversed(parts):  # the latest turns that fit, as far as they are not the system turn
                if part[1] > room or system and part[0] == system[0]:
                    break
                room -= part[1]
                kept.insert(0, part)
            parts = ([(*system, -1)] if system else []) + kept
            repeated, used = len(parts), sum(p[1] for p in parts)
        parts.append((text, tokens, len(escape(said)) if role == "assistant" else -1))
        used += tokens
        if role == "system":
            system = text, tokens
    yield window()


def format_conversations(turns: DataFrame, ranks_path: str, *, budget: int = 1024, history: int = 256) -> DataFrame:
    """Windows of ``conv_id, window, text, n_tokens, repeated, loss`` for ``turns`` (``conv_id, turn, role, text``).

    ``repeated`` counts the turns at the start that earlier windows have too; ``loss`` lists the character
    spans to train on. The latest system turn so far is the one retained. A turn longer than the budget stays whole, in a window
    that exceeds it. Null roles and texts count as empty; turns of null ``conv_id`` form one conversation. Repeated turn numbers
    are ordered by role and text, and all kept. Other columns are ignored.

    Tokens are counted where turns are read, so a long conversation's share of that work is spread over all tasks. Only the cutting goes
    through its turns in order, as a stream, whatever its length.
    """
    with open(ranks_path, "rb") as file:
        ranks = turns.sparkSession.sparkContext.broadcast(file.read())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value, {})
        for batch in batches:
            turns = zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())
            yield batch.append_column("tokens", pa.array([len(encode(format_turn(*turn))) // 4 for turn in turns], pa.int64()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "tokens"))))
        held = []
        for conv, said in groupby(rows, key=lambda row: row[0]):
            for number, window in enumerate(_windows((row[1:] for row in said), budget, history)):
                held.append((conv, number, *window))
                if len(held) == 256:
                    yield _batch(held)
                    held = []
        if held:
            yield _batch(held)

    texts = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    sized = texts.mapInArrow(counted, StructType([*texts.schema.fields, StructField("tokens", LongType())]))
    return sized.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(cut, WINDOW)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int32(), _LOSS)
    names = ("conv_id", "window", "text", "n_tokens", "repeated", "loss")
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def audit_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: for each conversation its turns and targets as counts and hashes.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line break, text, line break for each turn), ``loss_chars,
    loss_sha256`` (of all text under the loss mask), ``formatted_chars, n_windows``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "repeated", "loss"))))
        result = []
        for conv, own in groupby(rows, key=lambda row: row[0]):
            turns, targets, n_turns, n_loss, n_chars, n_windows = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, 0
            for _, text, repeated, loss in own:
                for role, said in read_turns(text)[repeated:]:
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in loss:
                    target = unescape(text[span["start"] : span["end"]])
                    targets.update(target.encode())
                    n_loss += len(target)
                n_chars, n_windows = n_chars + len(text), n_windows + 1
            result.append((conv, n_turns, turns.hexdigest(), n_loss, targets.hexdigest(), n_chars, n_windows))
        if result:
            yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int64()) for i, c in enumerate(zip(*result))], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long"
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(read, schema)


def format_and_audit(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all conversations as windows, then report what reading them back gives."""
    windows = format_conversations(turns, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return audit_windows(stored(windows, "chat_windows"))
