"""Exact distribution of document lengths in tokens.

Documents are counted by their encoded length first, so everything after that works on one
row per distinct length. Sums from the longest length downwards then answer, for every
possible context limit, how many documents are longer, how many tokens a corpus truncated at
that limit keeps, and at which quantile the limit lies.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.bpe import rank_encoder, tokenizer_file
from fieldbook.llm.corpus import read_corpus
from fieldbook.session import cut_lineage

BLOCK = 1024


def token_count(text: Column, ranks: str) -> Column:
    """Number of tokens of a text column by rank file ``ranks``; null counts as empty."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encoder = rank_encoder(ranks)
        return pa.array([len(encoder.encode(text.as_py() or "")) for text in texts], pa.int64())

    return count(text)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens`` of ``lengths`` (one row per document; null counts as 0):

    * ``docs``, ``tokens``: documents of exactly this length and their tokens
    * ``docs_longer``, ``tokens_longer``: the same over all longer documents
    * ``tokens_truncated``: tokens left when every document is cut at this length
    * ``share_within``: share of documents of at most this length

    The sums run over blocks of ``BLOCK`` lengths: within each block in parallel, and over
    one total per block.
    """
    # used twice below, and counting may mean encoding every text
    per_length = cut_lineage(
        lengths.select(F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"))
        .groupBy("n_tokens")
        .agg(F.count("*").alias("docs"))
        .withColumn("tokens", F.col("n_tokens") * F.col("docs"))
        .withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    )
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (
        per_length.groupBy("block")
        .agg(F.sum("docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
        .select(
            "block",
            F.coalesce(F.sum("block_docs").over(longer), F.lit(0)).alias("docs_after"),
            F.coalesce(F.sum("block_tokens").over(longer), F.lit(0)).alias("tokens_after"),
            F.sum("block_docs").over(everything).alias("all_docs"),
            F.sum("block_tokens").over(everything).alias("all_tokens"),
        )
    )
    in_block = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    docs_longer = F.coalesce(F.sum("docs").over(in_block), F.lit(0)) + F.col("docs_after")
    tokens_longer = F.coalesce(F.sum("tokens").over(in_block), F.lit(0)) + F.col("tokens_after")
    return (
        per_length.join(blocks, "block")
        .select(
            "n_tokens", "docs", "tokens", "all_docs", "all_tokens",
            docs_longer.alias("docs_longer"), tokens_longer.alias("tokens_longer"),
        )
        .select(
            "n_tokens",
            "docs",
            "tokens",
            "docs_longer",
            "tokens_longer",
            (F.col("all_tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens"))
            .alias("tokens_truncated"),
            (1 - F.col("docs_longer") / F.col("all_docs")).alias("share_within"),
        )
    )


def document_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length histogram of all documents."""
    text = F.col("text")
    docs = read_corpus(spark, base_dir, "documents")
    counted = docs.select(token_count(text, tokenizer_file("byte_bpe_50k.tiktoken")).alias("n_tokens"))
    return length_histogram(counted)
