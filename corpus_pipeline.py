"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``; its result is written as Parquet and read again as the
next stage's documents. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.near_duplicates import near_duplicate_groups
from rowsmith.llm.packing import pack_documents
from rowsmith.llm.repeats import cut_repeats
from rowsmith.llm.store import stored
from rowsmith.llm.toxicity import fit_on_labels, score_toxicity
from rowsmith.sources.work import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a model fitted on the labelled ones."""
    model = fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where("score < 0.5").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates; documents without an id all stay."""
    groups = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that an earlier document, or the same one, already has.

    Texts without repeats stay as they are; ``n_chars`` follows a text that was cut.
    """
    cut = cut_repeats(docs, keep_layout=True)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents table on."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
