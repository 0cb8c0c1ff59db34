"""From raw documents to packed training sequences, one operator after the other.

Every stage is written to the shared scratch folder and read again by the next, so a
lost executor costs a part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegraph.llm import decontamination, packing, repeated_text, simhash, weak_labels
from tidegraph.session import scratch_path
from tidegraph.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps.

    Those without words stay, and without labels the rules on shape decide. If one of
    several rows with an id is rejected, all of them go. Null ids stay.
    """
    verdicts = weak_labels.classify(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(verdicts.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id.

    Null and blank texts are near-duplicates of one another. Rows that repeat the
    smallest id stay, and so do null ids.
    """
    groups = simhash.near_duplicates(docs)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that an earlier one holds; those with nothing left go.

    Null and empty texts stay as they are, and rows with equal ids keep their own texts.
    """
    cut = repeated_text.remove_repeats(docs).where("n_removed > 0").select(
        F.struct("doc_id", "text_hash").alias("_row"), F.col("kept").alias("_rest")).dropDuplicates(["_row"])
    # A cut may split a character; what is left of it goes too.
    whole = F.regexp_replace(F.make_valid_utf8(F.col("_rest").cast("string")), "\ufffd", "")
    row = F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    joined = docs.withColumn("_row", row).join(cut, "_row", "left").where(F.col("_rest").isNull() | (whole != ""))
    return joined.withColumn("text", F.when(F.col("_rest").isNull(), F.col("text")).otherwise(whole)).withColumn(
        "n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item; null texts and null ids stay."""
    found = decontamination.find_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document lies in the training sequences; a null text is an empty document."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents of a table folder to packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
