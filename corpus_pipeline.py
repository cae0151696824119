"""Turns the raw ``documents`` table into a clean, deduplicated and tokenized corpus.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the corpus tables. What a stage returns is written as Parquet in the shared checkpoint folder
and read again by the next one, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm import decontamination, language, simhash_links, toxicity, tree_bpe
from fieldbook.llm.bpe import tokenizer_file
from fieldbook.llm.corpus import read_corpus
from fieldbook.session import checkpoint_root

#: Documents whose likeliest language has a lower chance than this are of no known language.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that look like no language in particular."""
    guess = language.predicted(F.col("text"), language.train(docs))
    known = (guess["lang_pred"] != language.UNKNOWN) & (guess["score"] >= MIN_LANGUAGE_SCORE)
    return docs.where(known)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, by a model fitted on the labelled ones."""
    model = toxicity.train(docs, read_corpus(spark, sf_dir, "labels"))
    return docs.where(toxicity.scored(F.col("text"), model) < toxicity.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Rows without an id come last in their group. Different texts under one id are different
    documents, and of those in one group one stays.
    """
    text_hash = F.xxhash64("text")
    late_id = text_hash.bitwiseAND(2**62 - 1) + 2**62
    keyed = docs.withColumn("__key", F.struct(F.coalesce("doc_id", late_id).alias("id"), text_hash.alias("hash")))
    groups = simhash_links.simhash_components(keyed.select(F.col("__key").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__key"))
    kept = keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"])
    return kept.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.without_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each document."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return docs.withColumn("token_ids", tree_bpe.encoded(F.col("text"), ranks))


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
