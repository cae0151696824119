"""Toxicity scores from weak supervision.

Many small voters, each a word or the beginning of words, say how much a text looks toxic.
They are found in the contexts of labelled texts: a pattern is a voter if it follows many
different words in toxic texts and few in clean ones, so a text that was copied often counts
once. A voter speaks up louder the more often its pattern occurs beyond what a clean text of
the same length would show.

A generative model then estimates, from labelled and unlabelled texts together, how loud each
voter is in toxic and in clean texts and which voters speak up together more than that
explains; those share their vote. Its posteriors are the labels of a linear classifier, which
gives the scores.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.corpus import read_corpus
from fieldbook.llm.samples import sample_per_label

SAMPLE_PER_LABEL = 4000
#: Documents of which the unlabelled ones take part in training, about.
SAMPLE_UNLABELLED = 8000
MAX_VOTERS = 400
MIN_CONTEXTS = 8
#: How much more frequent a voter's pattern is in toxic texts than in clean ones, at least.
MIN_LIFT = 6
PREFIX_LENGTHS = (4, 5, 6)
TOXIC_FROM = 0.7
#: Chance that a given label is right.
LABEL_ACCURACY = 0.98
#: Correlations under this many standard errors are taken for chance.
SURE_CORRELATION = 3
#: Evidence from which a voter is one level louder, and the most that counts.
LEVELS = (1, 3, 6)
MOST_EVIDENCE = 10


@dataclass
class Voters:
    """Finds patterns in texts. ``rates`` holds their frequency per word of clean text."""

    patterns: list[str]
    rates: list[float]
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def _search(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for number, pattern in enumerate(self.patterns):
                letters = pattern.strip()
                _, numbers = self._automaton.get(letters, (0, []))
                self._automaton.add_word(letters, (len(letters), [*numbers, number]))
            self._automaton.make_automaton()
        return self._automaton

    def evidence(self, text: str | None) -> dict[int, float]:
        """Evidence of each voter that speaks up, by its number: the log-likelihood ratio of
        its count against the clean rate. Case doesn't matter."""
        if not text or not self.patterns:
            return {}
        text = text.lower()
        counts: Counter[int] = Counter()
        for end, (length, numbers) in self._search().iter(text):
            start = end - length + 1
            if start and text[start - 1].isalpha():
                continue
            whole = end + 1 == len(text) or not text[end + 1].isalpha()
            counts.update(n for n in numbers if whole or not self.patterns[n].endswith(" "))
        words = text.count(" ") + 1
        found = {}
        for number, count in counts.items():
            expected = self.rates[number] * words
            if count > expected:
                found[number] = min(count * math.log(count / expected) - count + expected, MOST_EVIDENCE)
        return found


def find_voters(labelled: DataFrame, max_voters: int = MAX_VOTERS) -> Voters:
    """Patterns that mark toxic texts of ``labelled`` (``text``, ``toxic``).

    A pattern is a word followed by a space, or the first letters of words. At most
    ``max_voters`` patterns with the most contexts are kept.
    """
    words = F.concat(F.array(F.lit("")), F.array_remove(F.split(F.lower("text"), r"[^\p{L}]+"), ""))
    pairs = F.arrays_zip(
        F.slice(words, 1, F.size(words) - 1).alias("before"), F.slice(words, 2, F.size(words)).alias("word")
    )
    prefixes = [F.substring("word", 1, n) for n in PREFIX_LENGTHS]
    total = ""
    patterns = F.array_distinct(F.array(F.lit(total), F.concat("word", F.lit(" ")), *prefixes))
    counted = (
        labelled.select("toxic", F.explode(pairs).alias("pair"))
        .select("toxic", "pair.before", "pair.word")
        .distinct()
        .select("toxic", F.explode(patterns).alias("pattern"))
        .where((F.length("pattern") >= min(PREFIX_LENGTHS)) | (F.col("pattern") == total))
        .groupBy("pattern")
        .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
        .where((F.col("toxic") >= MIN_CONTEXTS) & (F.col("toxic") > F.col("clean") / 20))
        .orderBy(F.desc("toxic"), "pattern")
    )
    # the total comes first, as every context counts for it
    first = counted.first()
    if first is None or not first.clean:
        return Voters([], [])
    rate = (F.col("clean") + 0.5) / first.clean
    chosen = counted.where((F.col("toxic") / first.toxic >= rate * MIN_LIFT) & (F.col("pattern") != total))
    rows = chosen.select("pattern", rate.alias("rate")).limit(max_voters).collect()
    return Voters([row.pattern for row in rows], [row.rate for row in rows])


def shared_votes(speaks: np.ndarray, sides: list[np.ndarray]) -> np.ndarray:
    """Correlation of each two voters that the label doesn't explain, 0 where it may be chance.

    ``speaks`` has a row per text and a column per voter, ``sides`` the weight of each text
    among the toxic and among the clean ones.
    """
    common = np.zeros((speaks.shape[1],) * 2)
    for weight in sides:
        rest = speaks - weight @ speaks / max(weight.sum(), 1e-9)
        common += (rest * weight[:, None]).T @ rest
    spread = np.sqrt(np.diag(common)) + 1e-9
    common /= spread[:, None] * spread
    common[common < SURE_CORRELATION / np.sqrt(sum(sides).sum())] = 0
    np.fill_diagonal(common, 1)
    return common


def label_posteriors(evidence: np.ndarray, given: np.ndarray, toxic_share: float, rounds: int = 15) -> np.ndarray:
    """Chance that each text is toxic, from the ``evidence`` of all voters (one column each).

    ``given`` is 1 or 0 for labelled texts and -1 for others, of which ``toxic_share`` are
    expected to be toxic. The first round learns from the given labels; the others estimate the
    voters' habits and correlations from the posteriors of all texts. Voters that say the same
    of a text and correlate share one vote, whether they speak up or are silent.
    """
    level = sum((evidence >= least).astype(np.int8) for least in LEVELS)
    labelled = given >= 0
    prior = np.where(labelled, (2 * given - 1) * log_odds(LABEL_ACCURACY), log_odds(np.clip(toxic_share, 0.001, 0.999)))
    chance, counted = np.where(labelled, given, 0.5).astype(np.float32), labelled.astype(np.float32)
    for _ in range(rounds):
        sides = [chance * counted, (1 - chance) * counted]
        speaks = (level > 0).astype(np.float32)
        common = shared_votes(speaks, sides)
        sharing = [np.maximum(same @ common, 1) for same in (1 - speaks, speaks)]
        votes = prior
        for n in range(len(LEVELS) + 1):
            said = (level == n).astype(np.float32)
            toxic, clean = ((side @ said + 0.1) / (side.sum() + 0.1 * (len(LEVELS) + 1)) for side in sides)
            votes = votes + (said / sharing[n > 0]) @ np.log(toxic / clean)
        chance = (1 / (1 + np.exp(-np.clip(votes, -30, 30)))).astype(np.float32)
        counted = np.ones_like(chance)
    return chance


def log_odds(chance: float) -> float:
    return np.log(chance / (1 - chance))


def fit_linear(x: np.ndarray, target: np.ndarray, l2: float = 1e-3, steps: int = 3000) -> tuple[np.ndarray, float]:
    """Logistic regression of soft labels, with weights of at least 0, by Newton-like steps
    of one curvature bound per column."""
    weights, bias = np.zeros(x.shape[1], x.dtype), 0.0
    curve = (x * x.sum(axis=1, keepdims=True)).mean(axis=0) / 4 + x.mean(axis=0) / 4 + l2
    slope = (1 + x.sum(axis=1).mean()) / 4
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ weights + bias))) - target
        weights = np.maximum(weights - (x.T @ error / len(target) + l2 * weights) / curve, 0)
        bias -= error.mean() / slope
    return weights, bias


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` gives each voter's weight."""

    voters: Voters
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Chance that ``text`` is toxic; a null or empty text scores like one without votes."""
        votes = sum(self.weights[voter] * evidence for voter, evidence in self.voters.evidence(text).items())
        return float(1 / (1 + math.exp(-self.bias - votes)))


def train(
    docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, unlabelled: int = SAMPLE_UNLABELLED
) -> ToxicityModel:
    """Fit a model on texts of ``docs``, some of which ``labels`` (``doc_id``, ``toxic``) marks.

    About ``per_label`` toxic and as many clean labels are used, and the unlabelled ones among
    about ``unlabelled`` documents, each text once. A document with several labels is toxic if
    one says so. Without labels of both kinds every score is near 0.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = sample_per_label(known, "doc_id", "toxic", per_label)
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    # the sample's size is bounded by per_label
    labelled = texts.join(F.broadcast(sample), "doc_id")
    voters = find_voters(labelled)
    if not voters.patterns:
        return ToxicityModel(voters, np.empty(0), -5.0)
    others = texts.sample(min(1.0, unlabelled / max(texts.count(), 1)), seed=1).join(known, "doc_id", "left_anti")
    used = labelled.select("toxic", "text").union(others.dropDuplicates(["text"]).select(F.lit(-1), "text"))
    rows = used.select("toxic", heard(F.col("text"), voters).alias("evidence")).collect()
    evidence = np.zeros((len(rows), len(voters.patterns)), np.float32)
    given = np.array([row.toxic for row in rows])
    for i, row in enumerate(rows):
        evidence[i, list(row.evidence)] = list(row.evidence.values())
    toxic_share = known.agg(F.avg("toxic")).first()[0]
    return ToxicityModel(voters, *fit_linear(evidence, label_posteriors(evidence, given, toxic_share)))


def heard(text: Column, voters: Voters) -> Column:
    """Evidence of each voter that speaks up for each text, by its number."""

    @F.arrow_udf("map<int, double>")
    def hear(texts: pa.Array) -> pa.Array:
        found = [list(voters.evidence(text.as_py()).items()) for text in texts]
        return pa.array(found, pa.map_(pa.int32(), pa.float64()))

    return hear(text)


def scored(text: Column, model: ToxicityModel) -> Column:
    """Toxicity score of a text column, between 0 and 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document. Training sees neither labels nor texts of a third of them."""
    docs, labels = (read_corpus(spark, base_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs.where(~held_out), labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), scored(F.col("text"), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
