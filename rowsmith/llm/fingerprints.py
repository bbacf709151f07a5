"""Fingerprints of documents: Merkle trees over words, paragraphs and sections.

A paragraph is a line, its leaves are its words, each hashed with the word behind it, and a section is a
run of eight paragraphs. Each node's hash covers its children in order, so equal roots mean equal texts,
and comparing two trees from the root down leads to the paragraphs that differ.

A fingerprint is the root and a sample of the leaves: those of smallest hash. Two texts choose the same leaves wherever they agree, so two
fingerprints tell how alike the texts are, and they are short whatever the length of the texts. All of it is SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.records import with_column_once

#: A word with the white space behind it, or the white space a line starts with; very long words are several.
WORD = r"\S{1,20}+\s*+|\s++"
SECTION = 8
#: Leaves in a fingerprint, and the hexadecimal digits of the root and of each leaf.
SAMPLE, ROOT_DIGITS, LEAF_DIGITS = 64, 32, 8


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_merkle_tree(df: DataFrame, name: str, text: str) -> DataFrame:
    """Add the tree of column ``text`` as the struct ``name``: ``root`` (hex), and the hashes in order of ``sections``, ``paragraphs`` and ``leaves`` (a list for each paragraph).

    The root also covers the exact text. A null text counts as empty, and an empty text has one empty paragraph. A column of that name is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    words = F.transform(F.split(content, "\n"), lambda line: F.regexp_extract_all(line, F.lit(WORD), F.lit(0)))
    df = with_column_once(df, name, F.transform(words, lambda own: F.transform(own, lambda word, i: F.xxhash64(word, F.get(own, i + 1)))))
    paragraphs = F.transform(name, lambda own: F.xxhash64(own))
    sections = _with(paragraphs, lambda all: F.transform(F.sequence(F.lit(1), F.size(all), F.lit(SECTION)), lambda i: F.xxhash64(F.slice(all, i, SECTION))))
    root = F.concat(F.lpad(F.lower(F.hex(F.xxhash64(sections))), 16, "0"), F.left(F.sha2(content.cast("binary"), 256), F.lit(16)))
    return df.withColumn(name, F.struct(root.alias("root"), sections.alias("sections"), paragraphs.alias("paragraphs"), F.col(name).alias("leaves")))


def fingerprint(tree: Column) -> Column:
    """The root and up to ``SAMPLE`` leaves of smallest hash, in order, as hexadecimal text."""
    leaves = F.array_distinct(F.transform(F.flatten(tree["leaves"]), lambda leaf: F.shiftrightunsigned(leaf, 32)))
    sample = F.transform(F.slice(F.sort_array(leaves), 1, SAMPLE), lambda leaf: F.lpad(F.lower(F.hex(leaf)), LEAF_DIGITS, "0"))
    return F.concat(tree["root"], F.array_join(sample, ""))


def likeness(one: Column, other: Column) -> Column:
    """How alike the texts of two fingerprints are, from 0 to 1: twice the shared leaves over the leaves of both, each counted once.

    It is 1 for equal roots, exact if both fingerprints hold all leaves, and else an estimate from the ``SAMPLE`` smallest leaves of both texts.
    """

    def leaves(print_: Column) -> Column:
        return F.regexp_extract_all(F.substr(print_, F.lit(ROOT_DIGITS + 1)), F.lit(f".{{{LEAF_DIGITS}}}"), F.lit(0))

    def shared(both: Column) -> Column:
        a, b = both["a"], both["b"]
        whole = (F.size(a) < SAMPLE) & (F.size(b) < SAMPLE)
        seen = F.when(whole, F.array_union(a, b)).otherwise(F.slice(F.sort_array(F.array_union(a, b)), 1, SAMPLE))
        return _with(seen, lambda seen: F.struct(F.size(seen).alias("all"), F.size(F.array_intersect(F.array_intersect(a, b), seen)).alias("common")))

    found = _with(F.struct(leaves(one).alias("a"), leaves(other).alias("b")), shared)
    share = _with(found, lambda n: F.when(n["all"] == 0, 0.0).otherwise(2.0 * n["common"] / (n["all"] + n["common"])))
    return F.when(F.left(one, F.lit(ROOT_DIGITS)) == F.left(other, F.lit(ROOT_DIGITS)), 1.0).otherwise(share)


def changed_paragraphs(one: Column, other: Column) -> Column:
    """Numbers (from 0) of the paragraphs of tree ``one`` that differ from the same place in tree ``other``; only sections that differ are searched."""
    n = F.greatest(F.size(one["sections"]), F.size(other["sections"]))
    differing = F.filter(F.sequence(F.lit(0), n - 1), lambda i: ~F.get(one["sections"], i).eqNullSafe(F.get(other["sections"], i)))
    inside = F.flatten(F.transform(differing, lambda i: F.sequence(i * SECTION, i * SECTION + SECTION - 1)))
    return F.filter(inside, lambda i: ~F.get(one["paragraphs"], i).eqNullSafe(F.get(other["paragraphs"], i)))
