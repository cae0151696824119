"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams. Document frequencies are counted
over all learning rows; the weights are then fitted on a bounded sample with the
follow-the-regularized-leader rule, whose L1 penalty leaves most weights at zero and whose L2
penalty keeps the others small. A temperature, fitted on part of the sample, makes the scores
behave like probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.corpus import read_corpus
from fieldbook.llm.letters import letter_codes
from fieldbook.llm.samples import sample_per_label

BUCKETS = 1 << 15
LARGEST_GRAM = 3
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"
SCORE_TYPE = "struct<lang_pred: string, score: double>"


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of a text and how often each occurs; none without letters."""
    codes, _ = letter_codes(f" {text or ''} ")
    if len(codes) < 2:
        return np.empty(0, np.int64), np.empty(0)
    hashes, grams = codes, []
    for size in range(1, LARGEST_GRAM + 1):
        if size > 1:
            hashes = hashes[:-1] * np.uint32(0x9E3779B1) + codes[size - 1 :]
        grams.append((hashes * np.uint32(0x85EBCA6B)) >> np.uint32(17))
    counts = np.bincount(np.concatenate(grams), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets].astype(np.float64)


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf
    return weights / (np.linalg.norm(weights) or 1.0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: ``weights`` has a row per bucket and a column per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its probability; ``und`` and 0 for a text without letters."""
        buckets, counts = gram_counts(text)
        if not len(buckets) or not self.languages:
            return UNKNOWN, 0.0
        logits = weigh(counts, self.idf[buckets]) @ self.weights[buckets] + self.bias
        chances = _softmax(logits / self.temperature)
        return self.languages[int(chances.argmax())], float(chances.max())


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    n_classes: int,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
    passes: int = 3,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias from (buckets, values, class) rows by FTRL-proximal updates."""
    z, n = np.zeros((BUCKETS + 1, n_classes)), np.zeros((BUCKETS + 1, n_classes))

    def solve(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(passes):
        for buckets, values, target in rows:
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            z_at, n_at = z[at], n[at]
            w = solve(z_at, n_at)
            error = _softmax(x @ w)
            error[target] -= 1
            gradient = x[:, None] * error
            grown = n_at + gradient**2
            z[at] = z_at + gradient - (np.sqrt(grown) - np.sqrt(n_at)) / alpha * w
            n[at] = grown
    weights = solve(z, n)
    return weights[:BUCKETS], weights[BUCKETS]


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """The temperature under which ``targets`` are likeliest."""
    def loss(temperature: float) -> float:
        return -np.log(_softmax(logits / temperature)[np.arange(len(targets)), targets] + 1e-12).sum()

    return min(np.geomspace(0.05, 5, 60), key=loss) if len(targets) else 1.0


def _inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each bucket over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                found[gram_counts(text.as_py())[0]] += 1
                n += 1
        found[BUCKETS] = n
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["bucket", "docs"])

    counted = docs.select("text").mapInArrow(count, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs"))
    found = np.zeros(BUCKETS + 1)
    for bucket, n in counted.collect():
        found[bucket] = n
    return np.log((1 + found[BUCKETS]) / (1 + found[:BUCKETS])) + 1


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of ``docs``; rows with a null ``lang`` are left out.

    Weights are fitted on about ``per_language`` documents of each language. An empty table
    gives a model that knows no language.
    """
    docs = docs.where("lang IS NOT NULL")
    idf = _inverse_frequencies(docs)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [gram_counts(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("lang"),
                    pa.array([buckets.astype("<i4").tobytes() for buckets, _ in grams], pa.binary()),
                    pa.array([counts.astype("<f4").tobytes() for _, counts in grams], pa.binary()),
                ],
                ["lang", "buckets", "counts"],
            )

    sample = sample_per_label(docs.select("doc_id", "text", "lang"), "doc_id", "lang", per_language)
    sampled = sample.mapInArrow(features, "lang string, buckets binary, counts binary").collect()
    languages = sorted({row.lang for row in sampled})
    rows = []
    for row in sampled:
        buckets = np.frombuffer(row.buckets, "<i4")
        if len(buckets):
            rows.append((buckets, weigh(np.frombuffer(row.counts, "<f4"), idf[buckets]), languages.index(row.lang)))
    rows = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
    held = rows[: len(rows) // 5]
    weights, bias = fit_ftrl(rows[len(held) :], len(languages))
    logits = np.array([x @ weights[at] + bias for at, x, _ in held]).reshape(len(held), len(languages))
    temperature = fit_temperature(logits, np.array([target for *_, target in held], int))
    return LanguageModel(languages, idf, weights, bias, temperature)


def predicted(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column."""

    @F.arrow_udf(SCORE_TYPE)
    def predict(texts: pa.Array) -> pa.Array:
        rows = [model.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in rows], pa.string()), pa.array([score for _, score in rows], pa.float64())],
            ["lang_pred", "score"],
        )

    return predict(text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, with a quarter of the documents held out."""
    docs = read_corpus(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predicted(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score"
    )
