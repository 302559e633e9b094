"""The corpus operators over whole tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprop.llm import likelihood, mixing, neighbours, packing, quality, simhash, substrings, tokens, urls, vector_copies, warc, whitening
from tabprop.llm.common import SEPARATORS, read, shared_folder, stored


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document: 4-word shingles, up to 4 differing bits."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that 13-word passages of earlier documents cover, and a digest of the rest."""
    left = substrings.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"), window=13)
    words = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r")), SEPARATORS, " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document, whether it fails the base rules, and whether it is kept."""
    judged = quality.with_quality(read(spark, data_dir, "documents"), columns=["doc_id"])
    q = F.col("quality")
    return judged.select("doc_id", q.n_words.alias("n_words"), q.word_chars.alias("word_chars"),
                         q.n_symbols.alias("n_symbols"), q.n_dup_lines.alias("n_dup_lines"),
                         q.n_repeat_words.alias("n_repeat_words"), quality.base_failed(q).alias("base_failed"),
                         quality.kept(q).alias("kept"), q.probability.alias("probability"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document, in training order."""
    m = F.col("mix")
    plan = mixing.plan_mix(read(spark, data_dir, "documents"), mixing.cyclic_shares, budget=1.5, repeats=2, columns=["doc_id"])
    return plan.select("doc_id", m.size.alias("size"), m.source_size.alias("source_size"), m.target.alias("target"),
                       m.taken.alias("taken"), F.get(m.uses, F.lit(0)).position.alias("position")).orderBy("position", "doc_id")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    pieces = packing.token_pieces(read(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"], length=2048)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(stored(digests, "pieces"), capacity=2048)


URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allow or block rule that decides on every page's URL; pages without one are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read(spark, data_dir, "pages"), rules, default="allow")


def subword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    counts = tokens.token_counts(read(spark, data_dir, "documents"),
                                 os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def vector_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every vector whose id is divisible by 50."""
    return neighbours.top_matches(read(spark, data_dir, "embeddings"), every=50, k=5, scale=256)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, index the captures, and report what looking up every URL gives."""
    folder, pages = shared_folder(spark, "archives"), read(spark, data_dir, "pages")
    captures = warc.write_archives(pages, folder, least=1000)
    return warc.look_up(pages, warc.write_index(captures, folder))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all of them."""
    return likelihood.pseudo_likelihood(read(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the eight widest principal axes of all vectors, with unit variance.

    ``deviation`` is null where the exact sum exceeds a bigint.
    """
    rows = whitening.whiten(read(spark, data_dir, "embeddings"), components=8, scale=1024)
    return rows.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every vector: cosine 0.9 or more; the smallest id of a group is kept."""
    groups = vector_copies.near_copies(read(spark, data_dir, "embeddings"), least=0.9)
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
