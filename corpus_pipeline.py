"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and gets what the one before it kept. All but
the last return the columns of ``docs``; the last returns token pieces with their places
in the sequences. ``TOKENIZER_DIR`` names the folder with the vocabulary files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprop.llm import mixing, packing, quality, simhash, substrings
from tabprop.llm.common import read, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and are more likely good than not."""
    judged = quality.with_quality(docs, name="__quality")
    return judged.where(quality.kept(F.col("__quality"))).drop("__quality")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    return simhash.keep_first(docs, shingle=4, max_distance=4)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones have; ``n_chars`` follows the text."""
    cut = substrings.remove_repeats(docs, window=13, counts=("__words", "__removed"))
    n_chars = F.when(F.col("__removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out so that sources meet their weights."""
    return mixing.mixed(docs, shares=mixing.cyclic_shares, budget=1.5, repeats=2)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document in pieces, and their places in sequences of 2048 in training order."""
    return packing.ordered_sequences(docs, os.environ["TOKENIZER_DIR"], capacity=2048)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
