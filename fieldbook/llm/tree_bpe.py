"""Byte-level BPE encoding and decoding by tree reduction.

Encodings of neighbouring text parts can be joined: only the tokens around the join can
differ from those of the whole. A long text is therefore halved until its parts are short,
the parts are encoded, and neighbours are joined up the tree. Joining takes a window around
the join and lets it grow until both its edges lie where a word, a number or other text ends:
before white space, or between a letter or digit and a character of another kind. The tokenizer
never merges over such an edge, and what it does on one side does not depend on the other, so
tokens outside the window are final. Decoding concatenates the
bytes of the halves up the same tree.
"""

from __future__ import annotations

import functools
from unicodedata import ucd_3_2_0

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.bpe import WHITE_SPACE, PartEncoder, rank_encoder, token_bytes, tokenizer_file
from fieldbook.llm.corpus import read_corpus

LEAF_CHARS = 1400
LEAF_TOKENS = 1 << 14


@functools.lru_cache(1 << 16)
def _kind(letter: str) -> str:
    """L, N or another letter for the kind of a character; C if tokenizers may disagree on it, as
    on those that Unicode got later."""
    return ucd_3_2_0.category(letter)[0]


def _is_edge(text: str, at: int) -> bool:
    before, after = text[at - 1], text[at]
    if after in WHITE_SPACE:
        return before not in WHITE_SPACE
    return _kind(before) in "LN" and _kind(after) not in ("C", _kind(before))


def _tokens_in(ids: np.ndarray, n_bytes: int, lengths: np.ndarray) -> int:
    """How many of the first ids make up ``n_bytes`` bytes."""
    return int(np.searchsorted(np.cumsum(lengths[ids[:n_bytes]]), n_bytes)) + 1 if n_bytes else 0


def join_encodings(
    encoder: PartEncoder, text: str, middle: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Ids of ``text``, from the ids of its parts before and after ``middle``."""
    start = end = middle
    while start and not _is_edge(text, start):
        start -= 1
    while end < len(text) and not _is_edge(text, end):
        end += 1
    if start == end:
        return np.concatenate([left, right])
    from_left = _tokens_in(left[::-1], len(text[start:middle].encode()), encoder.lengths)
    from_right = _tokens_in(right, len(text[middle:end].encode()), encoder.lengths)
    return np.concatenate([left[: len(left) - from_left], encoder.encode(text[start:end]), right[from_right:]])


def encode_text(encoder: PartEncoder, text: str, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
    """Token ids of ``text``; parts of at most ``leaf_chars`` are encoded directly."""
    if len(text) <= leaf_chars:
        return encoder.encode(text)
    middle = len(text) // 2
    left = encode_text(encoder, text[:middle], leaf_chars)
    right = encode_text(encoder, text[middle:], leaf_chars)
    return join_encodings(encoder, text, middle, left, right)


def decode_ids(tokens: list[bytes], ids: np.ndarray, leaf_tokens: int = LEAF_TOKENS) -> bytes:
    """The bytes that ``ids`` stand for."""
    if len(ids) <= leaf_tokens:
        return b"".join(map(tokens.__getitem__, ids.tolist()))
    middle = len(ids) // 2
    return decode_ids(tokens, ids[:middle], leaf_tokens) + decode_ids(tokens, ids[middle:], leaf_tokens)


def encoded(text: Column, ranks: str) -> Column:
    """Token ids (array of int) of a text column by rank file ``ranks``; null counts as empty."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = rank_encoder(ranks)
        ids = [encode_text(encoder, text.as_py() or "") for text in texts]
        offsets = np.cumsum([0, *map(len, ids)])
        values = np.concatenate([np.empty(0, "<u4"), *ids]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))

    return encode(text)


def decoded(ids: Column, ranks: str) -> Column:
    """Bytes of a column of token ids by rank file ``ranks``; null counts as no ids."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        tokens = token_bytes(ranks)
        rows = (np.asarray(row.values) if row.is_valid else np.empty(0, np.int32) for row in column)
        return pa.array([decode_ids(tokens, row) for row in rows], pa.binary())

    return decode(ids)


def document_digests(spark: SparkSession, docs: DataFrame, ranks: str) -> DataFrame:
    """Per document: ``n_tokens`` and SHA-256 digests of its decimal ids, joined by commas,
    and of its decoded bytes. Null and empty texts have no tokens; repeated rows each give a
    row; other columns are ignored."""
    ids = docs.select("doc_id", encoded(F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode all documents; digests of both per document."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return document_digests(spark, read_corpus(spark, base_dir, "documents"), ranks)
