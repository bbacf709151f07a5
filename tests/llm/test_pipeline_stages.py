"""What each stage of the corpus pipeline keeps, on documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean and toxic texts with labels, copies, a passage that two texts share, and odd rows."""
    luck = random.Random(9)
    words = [f"w{i}" for i in range(3000)]

    def text(n, *extra):
        return " ".join(luck.choices(words, k=n) + list(extra))

    texts = {i: text(80) for i in range(60)} | {i: text(60, "vile", "scum", "vile", "scum", "filth", "scum") for i in range(60, 100)}
    passage = text(30)
    texts |= {200: text(100), 202: "", 203: None, 204: f"{text(40)} {passage} {text(40)}", 205: f"{text(40)} {passage} {text(40)}"}
    texts |= {201: texts[200], 206: texts[200] + " end"}
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame([*rows, (None, "no id", None, None, 5)], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 60)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_keeps_clean_documents_and_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == before.columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    others = {None, 200, 202, 203, 204, 205, *range(60)}
    assert set(kept["toxicity"]) == others | {201, 206}
    assert set(kept["near_duplicates"]) == others
    final = kept["repeated_passages"]
    assert set(final) == others
    changed = {i for i in others if final[i].text != kept["near_duplicates"][i].text}
    assert changed == {205} and len(final[205].text.split()) == 80 and final[205].n_chars == len(final[205].text)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == others and all(r.offset + r.length <= 2048 for r in packed)
