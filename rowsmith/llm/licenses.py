"""License notices in texts, found by votes on diagonals.

Every pair of neighbouring words of every text is hashed and joined to the places where it stands in a
set of notices. A match at word ``i`` of the text and word ``j`` of a notice votes for the diagonal
``i - j``: a notice that is quoted word for word puts all its votes on one. Votes on neighbouring
diagonals are merged, so a few words more or less do not break a span. The words themselves are
compared where hashes agree, and the number of words to add, drop or change decides.

All of it is SQL functions and joins; only the notices, a table of a few hundred rows, are broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.operators.records import with_column_once
from rowsmith.sources.work import read_table

#: Phrases that count wherever all their words stand one after the other: (label, phrase).
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]

#: Notices that count when few of their words differ: (label, notice). Words joined by ``_`` tell a license from others and must stand together.
NOTICES = [
    ("apache-2.0", "licensed under the apache_license version 2_0"),
    ("apache-2.0", "licensed under the apache_license_2_0"),
    ("apache-2.0", "licensed under the apache_2_0 license"),
    ("apache-2.0", "spdx_license_identifier_apache_2_0"),
    ("bsd", "redistribution and use in source_and_binary_forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc_by_nc_4_0"),
    ("cc-by-nc", "licensed under a creative commons attribution_noncommercial_4_0 international license"),
    ("cc-by-sa", "licensed under cc_by_sa_4_0"),
    ("cc-by-sa", "licensed under a creative commons attribution_sharealike_4_0 international license"),
    ("gpl-3.0", "licensed under the gnu_general_public_license version_3"),
    ("gpl-3.0", "licensed under the gnu_general_public_license_v3"),
    ("gpl-3.0", "under the terms of the gnu_general_public_license as published by the free software foundation either version_3 of the license"),
    ("mit", "released under the mit_license"),
    ("mit", "licensed under the mit_license"),
    ("mit", "under the terms of the mit_license"),
    ("mit", "spdx_license_identifier_mit"),
    ("mit", "permission is hereby granted free of charge to any person_obtaining a copy of this software"),
    ("mpl-2.0", "subject to the terms of the mozilla_public_license v_2_0"),
    ("mpl-2.0", "licensed under the mozilla_public_license_2_0"),
    ("mpl-2.0", "licensed under the mozilla_public_license version_2_0"),
    ("unlicense", "this is free and unencumbered_software released into the public domain"),
]

#: Words of a text that are matched together.
BLOCK = 64

_UPPER = "".join(map(chr, range(65, 91)))


def license_words(text: Column) -> Column:
    """Words of a text: A-Z in lower case, split at ASCII characters other than letters and digits; none if null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(parts, lambda word: word != "")


def _notice_tables(spark: SparkSession, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]], words_per_edit: int) -> tuple[DataFrame, DataFrame]:
    """One row for each notice, and one for each of its word pairs."""
    rows, pairs = [], []
    for number, (label, text) in enumerate([*phrases, *notices]):
        parts = re.findall(r"([a-z0-9]+)([^a-z0-9]*)", text.lower())
        words, exact = [word for word, _ in parts], number < len(phrases)
        needed = [at for at, (_, gap) in enumerate(parts[:-1]) if exact or gap == "_"]
        edits = 0 if exact else len(words) // words_per_edit
        rows.append((number, label, exact, edits, needed, words))
        pairs += [(number, len(words), edits, not needed or at == needed[0], at, *pair) for at, pair in enumerate(zip(words, words[1:]))]
    table = spark.createDataFrame(pairs, "notice int, length int, reach int, anchor boolean, at int, one string, two string")
    return spark.createDataFrame(rows, "notice int, label string, exact boolean, allowed int, needed array<int>, wording array<string>"), table.withColumn("pair", F.xxhash64("one", "two"))


def _closest(wording: Column, text: Column, allowed: Column) -> Column:
    """The part of ``text`` (words) that needs the fewest words changed to read like a notice: edits, difference in length, start, length."""

    def letters(words: Column) -> Column:  # one letter for each word, so that letters to edit are words to edit
        return F.array_join(F.transform(words, lambda word: F.char(F.array_position(wording, word) + 48)), "")

    def compare(start: Column, more: Column) -> Column:
        size = F.size(wording) + more
        part = F.substr(letters(text), start + 1, size)
        return F.struct(F.levenshtein(letters(wording), part).alias("edits"), F.abs(more).alias("more"), start.alias("start"), F.length(part).alias("size"))

    lengths = F.sequence(-allowed, allowed)
    return F.array_min(F.flatten(F.transform(F.sequence(F.lit(0), 2 * allowed), lambda start: F.transform(lengths, lambda more: compare(start, more)))))


def find_licenses(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
    phrases: Sequence[tuple[str, str]] = tuple(PHRASES), notices: Sequence[tuple[str, str]] = tuple(NOTICES), words_per_edit: int = 5,
) -> DataFrame:
    """Spans of ``id_column, label, exact, first_word, end_word, score``, one for each place found.

    A phrase (``exact``) needs all its words in a row. In a notice, one word for each ``words_per_edit`` may be added, dropped or
    changed. ``score`` is the share of word pairs found. Texts without a finding,
    null and empty ones included, give no row. Rows that repeat an id are searched together, so their ids should differ.
    """
    table, pairs = map(F.broadcast, _notice_tables(docs.sparkSession, phrases, notices, words_per_edit))  # at most as many rows as the notices have words
    # pairs carry a block of the words around them, not the whole text, so a long text takes time in proportion
    margin = 2 * max((len(re.findall(r"[a-z0-9]+", text.lower())) for _, text in [*phrases, *notices]), default=0)
    words = with_column_once(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), "words", license_words(F.col("text")))

    def block(first: Column) -> Column:
        start = F.greatest(first - margin, F.lit(0))
        return F.struct(first.alias("first"), start.alias("start"), F.slice("words", start + 1, first - start + BLOCK + margin).alias("words"))

    blocks = words.where(F.size("words") > 0).select("id", F.explode(F.transform(F.sequence(F.lit(0), F.size("words") - 1, F.lit(BLOCK)), block)).alias("block")).select("id", "block.*")
    own = F.slice("words", F.col("first") - F.col("start") + 1, BLOCK)
    pair = F.transform(own, lambda word, i: F.xxhash64(word, F.get("words", F.col("first") - F.col("start") + i + 1)))
    rolling = blocks.select("id", "start", "words", (F.col("first") - F.col("start")).alias("before"), F.posexplode(pair).alias("place", "pair")).withColumn("word", F.col("before") + F.col("place"))
    # where a notice's own words stand, the text around them is kept for the comparison; the other words are dropped before the shuffle
    start = F.greatest(F.col("word") - F.col("at") - F.col("reach"), F.lit(0))
    around = F.struct((F.col("start") + start).alias("start"), F.slice("words", start + 1, F.col("length") + 2 * F.col("reach")).alias("words"))
    matches = rolling.join(pairs, "pair").where((F.get("words", F.col("word")) == F.col("one")) & (F.get("words", F.col("word") + 1) == F.col("two")))
    matches = matches.select("id", "notice", (F.col("start") + F.col("word") - F.col("at")).alias("diagonal"), "at", F.when(F.col("anchor"), around).alias("around"))
    votes = matches.groupBy("id", "notice", "diagonal").agg(F.collect_set("at").alias("own"), F.max("around").alias("around")).join(table, "notice")
    # a phrase has one diagonal; a notice joins as many as its edits can reach
    reach = max((len(re.findall(r"[a-z0-9]+", text.lower())) // words_per_edit for _, text in notices), default=0)
    near = F.flatten(F.collect_list("own").over(Window.partitionBy("id", "notice").orderBy("diagonal").rangeBetween(-reach, reach)))
    merged = votes.withColumn("found", F.array_distinct(F.when(F.col("exact"), F.col("own")).otherwise(near)))
    merged = merged.where(F.col("around").isNotNull() & (F.size(F.array_except("needed", "found")) == 0))
    first = F.col("around.start") + F.col("span.start")
    spans = merged.withColumn("span", _closest(F.col("wording"), F.col("around.words"), F.col("allowed"))).where("span.edits <= allowed").select(
        "id", "label", "exact", F.col("span.edits").alias("edits"), (F.size("found") / (F.size("wording") - 1)).alias("score"), first.alias("first_word"), (first + F.col("span.size")).alias("end_word"),
    )
    # wordings of one license that overlap are one place, told by the closest of them
    along = Window.partitionBy("id", "label", "exact").orderBy("first_word", "end_word")
    apart = F.col("exact") | (F.col("first_word") >= F.max("end_word").over(along.rowsBetween(Window.unboundedPreceding, -1)))
    places = spans.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(1))).withColumn("place", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    best = places.groupBy("id", "label", "exact", "place").agg(F.max(F.struct(-F.col("edits"), "score", "first_word", "end_word")).alias("best"))
    return best.select(F.col("id").alias(id_column), "label", "exact", "best.first_word", "best.end_word", "best.score")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document: how many license phrases it has and where, and the labels of all notices found. Rows without an id count as one document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")

    def labels(kept: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(kept, F.col("label")))), ",")

    spans = find_licenses(docs).groupBy("doc_id").agg(
        F.count_if("exact").alias("n_base"), F.min(F.when(F.col("exact"), F.col("first_word"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first_word"))).alias("last_word"), labels(F.col("exact")).alias("base_labels"), labels(F.lit(True)).alias("labels"), F.max("score").alias("score"),
    )
    sizes = docs.select("doc_id", F.size(license_words(F.col("text"))).cast("long").alias("n_words"))
    spans = spans.withColumnRenamed("doc_id", "id")
    return sizes.join(spans, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
