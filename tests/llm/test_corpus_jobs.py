"""Corpus jobs against plain Python on small made-up tables with odd rows, exact round trips and held-out labels."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowsmith.llm import chat, fingerprints, licenses, near_duplicates, neighbours, packing, repeats, segmentations, toxicity, warc

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, id string, n_words int, score string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: near and exact copies, shared passages, odd white space, nulls; extra columns carry names the jobs use."""
    luck = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["É", "ßx", "don't", "漢字", "a▁b", "<|endoftext|>"]
    base = [luck.choices(words, k=n) for n in (300, 120, 90, 60, 25, 19, 20, 3, 1, 4000)]
    texts = [None, "", "  \n\t ", "one", " lead", "trail ", "a  b\n\nc \n d", "x" * 9000, "the " * 500]
    for n, own in enumerate(base):
        texts += [" ".join(own), " ".join(own).upper() if n % 2 else "\n".join(own)]
        edited = list(own)
        for _ in range(len(own) // 60):
            edited[luck.randrange(len(own))] = "changed"
        texts += [" ".join(edited), "new start " + " ".join(own[: len(own) // 2]) + "  "]
    rows = [(i * 3, text, "x", 1, None) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[-2], None, None, None)], DOCS).repartition(5).cache()


def known(docs):
    return sorted((r.doc_id, r.text or "") for r in docs.collect() if r.doc_id is not None)


def test_repeated_passages_match_a_scan_of_all_windows(docs):
    seen, want = set(), {}
    for doc_id, text in known(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        want[doc_id] = (" ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone))
    got = repeats.cut_repeats(docs)
    assert got.columns == ["doc_id", "text", "id", "score", "n_words", "n_removed"]
    assert {r.doc_id: (r.text or "", r.n_words, r.n_removed) for r in got.collect() if r.doc_id is not None} == want
    kept = {r.doc_id: r for r in repeats.cut_repeats(docs, keep_layout=True).collect()}
    assert all(kept[d].text.split() == want[d][0].split() for d in want if kept[d].text and "\x1c" not in kept[d].text)
    assert all((kept[d].text or "") == text for d, text in known(docs) if not want[d][2])
    assert kept[None].n_removed == 0


def test_near_duplicate_groups_match_all_pairs(docs):
    sets, lower = {}, str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    for doc_id, text in known(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(lower))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {d: (got[d].n_shingles, got[d].component_id, got[d].kept) for d in sets} == {d: (len(sets[d]), g, g == d) for d, g in group.items()}
    assert got[None].kept and got[None].component_id is None
    assert len(set(group.values())) < len(group)


def test_sketches_fill_every_coordinate_and_estimate_similarity():
    values = np.random.default_rng(1).integers(0, 2**63, 3000).astype(np.uint64)
    one, other, single = values[:900], values[100:1000], values[:1]
    sketch = near_duplicates.sketches(np.concatenate([one, other, single]), np.array([0, 900, 1800, 1801]), 1024)
    assert (sketch < 2**64 - 1).all()
    assert abs((sketch[0] == sketch[1]).mean() - 0.8) < 0.06


def test_packing_keeps_every_token_once_and_leaves_little_room(docs):
    model = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    rows = packing.pack(packing.token_pieces(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"), capacity=256).cache(), 256).collect()
    for doc_id, text in known(docs):
        ids = [*model.encode(text, add_special_tokens=False).ids, 0]
        own = sorted((r.piece, r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == doc_id)
        assert np.frombuffer(b"".join(r[3] for r in own), "<u4").tolist() == ids
        assert all(length == 256 for _, _, length, _ in own[1:])
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 1


def test_packing_refuses_wrong_lengths_and_takes_an_empty_table(spark):
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(1, 9)], "a int, length int"), 8)
    assert packing.pack(spark.createDataFrame([], "a int, length int"), 8).collect() == []


def test_license_phrases_match_a_plain_search(spark):
    texts = ["CC BY, cc-by and cc by", "All rights reserved. the general Public license", None, "", "cc", "Released under\nthe MIT License!", "released under the old MIT license", "all rights are reserved"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.doc_id, r.label, r.exact, r.first_word) for r in licenses.find_licenses(docs).collect()]
    want = [(0, "cc-by", True, 0), (0, "cc-by", True, 2), (0, "cc-by", True, 5), (1, "reserved", True, 0), (1, "gpl", True, 4), (5, "mit", False, 0), (6, "mit", False, 0)]
    assert sorted(got) == sorted(want)


def test_license_notices_are_found_in_usual_wordings_and_told_apart(spark):
    texts = {
        "Licensed under the MIT License": "mit", "Licensed under the Apache License 2.0": "apache-2.0", "licensed under the Apache License, Version 2.0": "apache-2.0",
        "Released under the GNU General Public License v3": "gpl-3.0", "This work is licensed under CC BY-NC 4.0.": "cc-by-nc", "SPDX-License-Identifier: MIT": "mit", "licensed by the MIT license": "mit",
        "Redistribution and use in source and binary forms, with or without any modification, is permitted": "bsd",
        "licensed under the Apache License, Version 1.0": None, "released under the ACME license": None, "licensed under CC BY-NC-SA 4.0": None,
        "licensed under the GNU General Public License version 2": None, "licensed under the GNU Lesser General Public License version 3": None,
        "released under the very old and worn MIT license": None, "under the under the under the MIT license": "mit",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.doc_id, r.label) for r in licenses.find_licenses(docs).where("not exact").collect()]
    assert sorted(got) == [(i, label) for i, label in enumerate(texts.values()) if label]


def with_prints(rows):
    trees = fingerprints.with_merkle_tree(fingerprints.with_merkle_tree(rows, "a", "one"), "b", "other")
    return trees.withColumns({"x": fingerprints.fingerprint(F.col("a")), "y": fingerprints.fingerprint(F.col("b"))})


def test_fingerprints_tell_equal_texts_and_locate_edits(spark):
    lines = [f"Line {i} says something of its own, number {i * 7}. And more." for i in range(40)]
    edited = [*lines[:20], "Something else stands here.", *lines[21:]]
    rows = spark.createDataFrame([("\n".join(lines), "\n".join(edited)), ("", None), ("a b", "a  b"), ("", "x")], "one string, other string")
    got = with_prints(rows).select(fingerprints.changed_paragraphs(F.col("a"), F.col("b")), fingerprints.likeness(F.col("x"), F.col("y")), F.col("x") == F.col("y")).collect()
    assert got[0][0] == [20] and 0.85 < got[0][1] < 1 and not got[0][2]
    assert got[1][1:] == (1.0, True) and got[1][0] == []
    assert not got[2][2] and got[3][1] == 0


def test_likeness_follows_from_two_fingerprints_and_is_close_to_the_share_of_common_word_pairs(spark):
    luck = random.Random(4)
    pairs = [("", ""), ("a", "b"), ("a", "a"), (" a", "a"), ("a b c", "a b d"), ("x\ny", "x\n\ny")]
    for _ in range(200):
        one = [str(luck.randrange(400)) for _ in range(luck.choice((5, 30, 60, 300, 3000)))]
        cut = luck.randint(0, len(one))
        pairs.append((" ".join(one), " ".join(one[:cut] + [str(luck.randrange(400)) for _ in one[cut:]])))

    def share(one, other):
        leaves = []
        for text in (one, other):
            lines = [re.findall(r"\S{1,20}\s*|\s+", line) for line in text.split("\n")]
            leaves.append({leaf for line in lines for leaf in zip(line, [*line[1:], None])})
        a, b = leaves
        return 1.0 if one == other else 2 * len(a & b) / max(1, len(a) + len(b)), max(len(a), len(b))

    prints = with_prints(spark.createDataFrame(pairs, "one string, other string")).select("one", "other", "x", "y")
    errors = []
    for one, other, x, y, near in prints.select("*", fingerprints.likeness(F.col("x"), F.col("y"))).collect():
        exact, leaves = share(one, other)
        assert len(x) <= 32 + 8 * 64 and 0 <= near <= 1
        # the same number from the two strings alone
        a, b = ({p[i : i + 8] for i in range(32, len(p), 8)} for p in (x, y))
        seen = sorted(a | b)[: None if max(len(a), len(b)) < 64 else 64]
        common = len(a & b & set(seen))
        assert near == pytest.approx(1.0 if x[:32] == y[:32] else 2 * common / max(1, len(seen) + common))
        if leaves < 64:
            assert near == pytest.approx(exact)
        errors.append(abs(near - exact))
    assert max(errors) < 0.25 and np.mean(errors) < 0.04


def test_warc_round_trip_and_audit(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://x/{i}", f"<p>{i}</p>\r\n\r\nmore\n" * (i % 9)) for i in range(400)], "id int, url string, html string").coalesce(2)
    record = warc.warc_record(F.col("id"), F.col("url"), F.col("html")).alias("value")
    warc.write_warc(pages.select(record), str(tmp_path / "a"))
    # damage made up for the test: one text changes, one record is gone
    broken = pages.where("id <> 7").withColumn("html", F.when(F.col("id") == 301, F.lit("lost")).otherwise(F.col("html")))
    warc.write_warc(broken.select(record), str(tmp_path / "b"))
    one, two = (warc.read_warc(spark, str(tmp_path / name)) for name in "ab")
    assert {(r.uri, r.payload, r.whole) for r in one.collect()} == {(r.url, r.html, True) for r in pages.collect()}
    assert {(r.record_id, r.status) for r in warc.audit_replicas(one, two).collect()} == {("<urn:record:7>", "missing"), ("<urn:record:301>", "changed")}
    assert warc.audit_replicas(one, one).collect() == []


def test_audit_locates_damaged_stored_bytes(spark, tmp_path):
    luck = random.Random(7)
    pages = spark.createDataFrame([(i, f"http://x/{i}", " ".join(str(luck.random()) for _ in range(20))) for i in range(300)], "id int, url string, html string").coalesce(1)
    warc.write_warc(pages.select(warc.warc_record(F.col("id"), F.col("url"), F.col("html"))), str(tmp_path / "a"))
    (file,) = (tmp_path / "a").glob("part-*")
    raw = file.read_bytes()
    starts = [m.start() for m in re.finditer(re.escape(warc.MEMBER), raw)]
    assert len(starts) == 300 and gzip.decompress(raw).count(b"WARC/1.1\r\n") == 300
    # damage made up for the test: in headers, first and last bytes of members, two neighbours, and the first and last record
    places = {0: 0, 20: 1, 50: 9, 51: 12, 52: 12, 90: 30, 130: 200, 299: 100}
    damaged = bytearray(raw)
    for record, place in places.items():
        damaged[starts[record] + place] ^= 0x55
    damaged[starts[201] - 2] ^= 0x55
    for name, ending in (("b", file.name), ("c", "crawl.warc.gz")):
        (tmp_path / name).mkdir()
        (tmp_path / name / ending).write_bytes(damaged)
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "crawl.warc.gz").write_bytes(raw)
    want = {(f"<urn:record:{i}>", "changed") for i in [*places, 200]}
    for one, two in ("ab", "dc"):
        found = warc.audit_replicas(*(warc.read_warc(spark, str(tmp_path / name)) for name in (one, two))).collect()
        assert {(r.record_id, r.status) for r in found} == want and len(found) == len(want)
        assert {r.offset for r in found} == {starts[i] for i in [*places, 200]}


def test_records_are_cut_by_length_and_keep_their_bytes(spark, tmp_path):
    # made-up archives: two versions, a record inside a payload, closing blank lines, Latin-1
    bodies = [b"caf\xe9", b"caf\xe8", b"end\r\n\r\n", b"end", b"", b"in\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\nabc"]
    for version in (b"1.0", b"1.1"):
        records = [b"WARC/%b\r\nWARC-Record-ID: <%d>\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (version, i, len(body), body) for i, body in enumerate(bodies)]
        for name, data in (("plain.warc", b"".join(records)), ("whole.warc.gz", gzip.compress(b"".join(records))), ("each.warc.gz", b"".join(map(gzip.compress, records)))):
            folder = tmp_path / version.decode() / name
            folder.mkdir(parents=True)
            (folder / name).write_bytes(data)
            got = warc.read_warc(spark, str(folder)).orderBy("place").select("record_id", F.col("payload").cast("binary"), "whole").collect()
            assert [(r[0], bytes(r[1]), r[2]) for r in got] == [(f"<{i}>", body, True) for i, body in enumerate(bodies)]
    # a Latin-1 letter and a lost blank line are differences
    for name, html in (("one", [b"\xe9", b"x\r\n\r\n", b"same"]), ("two", [b"\xe8", b"x", b"same"])):
        pages = spark.createDataFrame(list(enumerate(map(bytearray, html))), "id int, html binary").coalesce(1)
        warc.write_warc(pages.select(warc.warc_record(F.col("id"), F.lit("u"), F.col("html"))), str(tmp_path / name))
    found = warc.audit_replicas(*(warc.read_warc(spark, str(tmp_path / name)) for name in ("one", "two"))).collect()
    assert {(r.record_id, r.status) for r in found} == {("<urn:record:0>", "changed"), ("<urn:record:1>", "changed")}


def test_sampled_segmentations_decode_and_repeat(docs):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    first = {r.doc_id: r for r in segmentations.sample_segmentations(docs, model).collect()}
    again = {r.doc_id: r for r in segmentations.sample_segmentations(docs.repartition(2), model).collect()}
    assert first == again and all(r.lossless for r in first.values())
    other = {r.doc_id: r for r in segmentations.sample_segmentations(docs, model, seed=1).collect()}
    assert other != first


def test_chat_windows_read_back_and_train_each_answer_once(spark):
    # made-up turns; some imitate the template's marks
    turns = [(c, t, ("system", "assistant", "user")[t % 3 if t else 0], f"<|im_end|> <\\| {c} {t} " + "word " * (t * 7 % 50)) for c in range(4) for t in range(30)]
    turns += [(9, 0, None, None), (None, 1, "assistant\nx\\n", "y"), (8, 0, "assistant", "long " * 900), (8, 0, "assistant", "long " * 900)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    windows = chat.format_conversations(table, os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"), budget=200, history=60).cache()
    assert all(r.n_tokens <= 200 or len(chat.read_turns(r.text)) - r.repeated == 1 for r in windows.collect())
    got = {r.conv_id: r for r in chat.audit_windows(windows).collect()}
    for conv in {t[0] for t in turns}:
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        answers = "".join(text for role, text in own if role == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars, got[conv].loss_sha256) == (len(own), len(answers), hashlib.sha256(answers.encode()).hexdigest())


def test_maximal_segments_match_brute_force():
    luck = random.Random(3)
    for _ in range(300):
        places = sorted(luck.sample(range(40), luck.randint(1, 9)))
        gains = [luck.uniform(0.5, 5) for _ in places]
        scores = [-0.7] * 40
        for place, gain in zip(places, gains):
            scores[place] = gain

        def split(low, high):
            spans = [(sum(scores[a:b]), -a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
            if not spans or max(spans)[0] <= 0:
                return []
            total, a, b = max(spans)
            return [*split(low, -a), (-a, b, total), *split(b, high)]

        got = toxicity.maximal_segments(np.array(places), np.array(gains), 0.7)
        assert [g[:2] for g in got] == [s[:2] for s in split(0, 40)]


def test_toxicity_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = toxicity.toxic_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out and toxic is not null").collect()
    assert all((zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    toxic = [r.predicted for r in rows if r.toxic]
    assert np.mean(toxic) > 0.85 and np.mean([r.predicted for r in rows if not r.toxic]) < 0.01


def test_neighbours_match_brute_force(spark):
    luck = np.random.default_rng(2)
    vectors = luck.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5020, [float("nan")] * 16), (5040, [1.0]), (None, [1.0] * 16), rows[20]]
    got = neighbours.nearest(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>"), "vec_id % 20 = 0").collect()
    hits = 0
    for query in range(0, 3000, 20):
        own = [(r.rank, r.vec_id) for r in sorted(got) if r.query_id == query]
        exact = (vectors.astype(float) * vectors[query].astype(float)).sum(axis=1)
        exact[query] = -np.inf
        hits += len({v for _, v in own} & set(np.lexsort((np.arange(3000), -exact))[:20].tolist()))
        assert [r for r, _ in own] == list(range(1, 21))
    assert len(got) == 3000 and hits / 3000 >= 0.9
    assert neighbours.nearest(spark.createDataFrame(odd[:2], "vec_id long, embedding array<float>"), "true").collect() == []


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.cut_repeats(docs).collect() == near_duplicates.near_duplicate_groups(docs).collect() == licenses.find_licenses(docs).collect() == []
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.fit_on_labels(docs, labels)).collect() == []


def test_license_scan_takes_time_in_proportion_and_reaches_over_blocks(spark):
    def seconds(n):
        text = "word other " * (n // 2)
        notices = {at: "licensed under the mit license " for at in range(0, n, n // 50)}
        words = text.split()
        for at, notice in notices.items():
            words[at : at + 5] = notice.split()
        docs, begin = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string"), time.perf_counter()
        found = licenses.find_licenses(docs).collect()
        assert sorted((r.first_word, r.label) for r in found) == [(at, "mit") for at in notices]
        return time.perf_counter() - begin

    seconds(1000)
    assert seconds(1_000_000) < 20 * seconds(100_000)


def test_license_labels_of_documents_without_an_id(spark, tmp_path):
    rows = [(None, "All rights reserved"), (4, "cc by"), (5, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {(r.doc_id, r.n_words, r.n_base, r.labels) for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    assert got == {(None, 3, 1, "reserved"), (4, 2, 1, "cc-by"), (5, 0, 0, "")}
