"""Passages that repeat across documents, found by relative Lempel-Ziv parsing.

A document is parsed into factors, each the longest run of words that a block of reference
texts holds at that point. A factor of at least a window's length is a repeated passage. One
that the parse has cut in two lies across a factor boundary, where both factors together are
that long, so windows are checked there once more; then none is missed.

Documents can't meet the texts of all others, so references are dealt into blocks by what they
share. Every window of ``WINDOW`` words has an anchor, the run of ``ANCHOR`` words in it with the
smallest hash. Equal windows have equal anchors, so a document meets just the blocks of its own
anchors. A block holds the surroundings of one anchor, as far as windows with it reach, once for
each different text, in order of their first documents. All are aligned at the anchor. Where an
anchor has more different surroundings than a block may hold, their windows are counted by hash
instead, which splits over any number of tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from fieldbook.llm.corpus import read_corpus, stored

WINDOW = 50
ANCHOR = 16
#: Words before an anchor that a window with it can reach, and the length of its surroundings.
BEFORE = WINDOW - ANCHOR
AROUND = BEFORE + WINDOW
BLOCK_TEXTS = 256
KNOWN_WORDS = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
KEY = ("doc_id", "text_key")
AROUND_ANCHOR = pa.schema([*((name, pa.int64()) for name in ("doc_id", "anchor", "context", "texts")), ("words", pa.binary())])
SPAN = pa.schema([("anchor", pa.int64()), ("context", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


class WordHashes(dict):
    """Hashes of words, computed once for each while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def find_anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchors of all windows of a text start, given its words' hashes, and their own
    hashes. Of equal hashes in a window the first counts."""
    runs, size, factor = words, 1, FACTOR
    while size < ANCHOR:
        runs, size, factor = runs[:-size] * np.uint64(factor) + runs[size:], size * 2, factor * factor % 2**64
    runs = runs ^ (runs >> np.uint64(32))
    windows = np.lib.stride_tricks.sliding_window_view(runs * np.uint64(FACTOR), BEFORE + 1)
    chosen = [windows[i : i + 4096].argmin(axis=1) + np.arange(i, min(i + 4096, len(windows))) for i in range(0, len(windows), 4096)]
    places = np.unique(np.concatenate(chosen))
    return places, runs[places]


def reach(text: np.ndarray, references: np.ndarray) -> np.ndarray:
    """For each word of ``text``, where the longest match with any reference that starts there
    ends. References have a row each, aligned with the text."""
    ends = np.where((references == text) & (text != 0), len(text), np.arange(len(text)))
    return np.minimum.accumulate(ends[:, ::-1], axis=1)[:, ::-1].max(axis=0, initial=0)


def repeated_spans(ends: np.ndarray, window: int = WINDOW) -> list[tuple[int, int]]:
    """Spans of a text covered by windows that a reference holds.

    ``ends`` tells where the longest match from each word on ends, as :func:`reach` does. The text
    is parsed greedily into the longest factors."""
    spans, start, before = [], 0, 0
    while start < len(ends):
        end = max(int(ends[start]), start + 1)
        if end - start >= window:
            spans.append((start, end))
        if end - before >= window:
            # a window across the boundary starts in the factor before and is matched from there
            for cut in range(max(before, start - window) + 1, start):
                if ends[cut] - cut >= window:
                    spans.append((cut, int(ends[cut])))
        before, start = start, end
    return spans


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per anchor of each text, with a hash of its surroundings."""
    known = WordHashes()
    for batch in batches:
        found, counts = [], []
        for text in batch.column("text"):
            words = known.of(text.as_py().encode().split())
            counts.append(0)
            if len(words) >= WINDOW:
                places, anchors = find_anchors(words)
                around = memoryview(np.pad(words, (BEFORE, WINDOW)).tobytes())
                contexts = [xxhash.xxh64_intdigest(around[8 * at : 8 * (at + AROUND)]) for at in places.tolist()]
                found.append((places, anchors.view(np.int64), np.array(contexts, np.uint64).view(np.int64)))
                counts[-1] = len(places)
        if found:
            owner = pa.array(np.repeat(np.arange(len(counts)), counts))
            columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name).take(owner) for name in KEY), *columns], [*KEY, "place", "anchor", "context"]
            )


def _texts_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes around the places asked for in each text."""
    known = WordHashes()
    for batch in batches:
        for doc_id, text, asked in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "asked"))):
            padded = memoryview(np.pad(known.of(text.encode().split()), (BEFORE, WINDOW)).tobytes())
            for some in itertools.batched(asked, 4096):
                rows = [
                    row | {"doc_id": doc_id, "words": padded[8 * row["place"] : 8 * (row["place"] + AROUND)].tobytes()}
                    for row in some
                ]
                yield pa.RecordBatch.from_pylist(rows, AROUND_ANCHOR)


def _parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each text of a block relative to those of earlier documents. Blocks are sorted by
    document and follow one another."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, block in itertools.groupby(rows, lambda row: row["anchor"]):
        block = list(block)
        words = np.frombuffer(b"".join(row["words"] for row in block), np.uint64).reshape(-1, AROUND)
        found, earlier = [], 0
        for i, row in enumerate(block):
            if row["doc_id"] != block[earlier]["doc_id"]:
                earlier = i
            for start, end in repeated_spans(reach(words[i], words[:earlier])):
                found.append({"anchor": row["anchor"], "context": row["context"], "start": start - BEFORE, "end": end - BEFORE})
        if found:
            yield pa.RecordBatch.from_pylist(found, SPAN)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all windows with the anchor in the middle of each text."""
    for batch in batches:
        words = batch.column("words").to_pylist()
        for start in range(BEFORE + 1):
            part = [text[8 * start : 8 * (start + WINDOW)] for text in words]
            whole = np.array([np.frombuffer(text, np.uint64).all() for text in part])
            digest = pa.array([xxhash.xxh3_128_digest(text) for text in part], pa.binary())
            place = pa.array(np.full(len(part), start - BEFORE, np.int32))
            columns = [batch.column(name) for name in ("doc_id", "anchor", "context")]
            yield pa.RecordBatch.from_arrays([*columns, place, digest], ["doc_id", "anchor", "context", "start", "window"]).filter(pa.array(whole))


def _spans_of_contexts(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Spans, relative to the anchor, that the first document with some surroundings repeats from
    earlier ones with the same anchor."""
    crowd = stored(contexts.groupBy("anchor").agg(F.count("*").alias("texts")).where("texts > 1"), "passage-crowds")
    several = contexts.join(crowd, "anchor").select("first.*", F.struct("first.place", "anchor", "context", "texts").alias("row"))
    asked = several.groupBy(*KEY).agg(F.collect_list("row").alias("asked"))
    asked = texts.join(asked, [*KEY]).dropDuplicates([*KEY])
    cut = stored(asked.mapInArrow(_texts_around, from_arrow_schema(AROUND_ANCHOR)), "passage-blocks")
    order = ["anchor", "doc_id", "context"]
    blocks = cut.where(F.col("texts") <= BLOCK_TEXTS).repartition("anchor").sortWithinPartitions(*order)
    parsed = blocks.mapInArrow(_parse_blocks, from_arrow_schema(SPAN))
    windows = cut.where(F.col("texts") > BLOCK_TEXTS).mapInArrow(
        _windows, "doc_id long, anchor long, context long, start int, window binary"
    )
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    first = stored(first.where("first_doc < last_doc"), "passage-windows")
    again = windows.join(first, "window").where("doc_id > first_doc")
    return parsed.union(again.select("anchor", "context", "start", (F.col("start") + WINDOW).alias("end")))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (xxhash64 of the text) and ``spans`` of each text of ``docs`` that
    repeats windows from documents with a smaller ``doc_id``.

    ``spans`` lists the words covered by such windows as ``start`` and ``end`` word numbers, in any
    order and possibly overlapping; ends may lie beyond the text.

    Counts per key are stored before they are joined to rows: adaptive execution splits a hot key
    only in joins of plain tables."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    texts = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
    anchors = stored(
        texts.mapInArrow(_anchor_rows, "doc_id long, text_key long, place long, anchor long, context long"), "passage-anchors"
    )
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = stored(shared.select("anchor"), "passage-shared")
    anchors = stored(anchors.join(shared, "anchor", "left_semi"), "passage-shared-anchors")
    contexts = anchors.groupBy("anchor", "context").agg(F.min(F.struct(*KEY, "place")).alias("first"))
    contexts = stored(contexts, "passage-contexts")
    parsed = _spans_of_contexts(texts, contexts).groupBy("anchor", "context")
    parsed = parsed.agg(F.collect_set(F.struct("start", "end")).alias("parsed"))
    known = contexts.select("anchor", "context", F.col("first.doc_id").alias("first_doc")).join(parsed, ["anchor", "context"], "left")
    known = stored(known, "passage-spans")
    # later documents repeat all of it
    everything = F.array(F.struct(F.lit(-BEFORE).alias("start"), F.lit(WINDOW).alias("end")))
    spans = F.when(F.col("doc_id") > F.col("first_doc"), everything).otherwise(F.col("parsed"))
    found = anchors.join(known, ["anchor", "context"]).select(*KEY, "place", F.inline(spans))
    span = F.struct((F.col("place") + F.col("start")).alias("start"), (F.col("place") + F.col("end")).alias("end"))
    return found.groupBy(*KEY).agg(F.collect_set(span).alias("spans"))


KEPT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def keep_words(text: str | None, spans: list[dict] | None) -> dict:
    """What is left of a text without the words in ``spans``, joined by single spaces."""
    words = (text or "").encode().split()
    gone = np.zeros(len(words), bool)
    for span in spans or ():
        gone[max(span["start"], 0) : span["end"]] = True
    kept = b" ".join(itertools.compress(words, ~gone)) if spans else b" ".join(words)
    return {"n_words": len(words), "n_removed": int(gone.sum()), "kept": kept.decode()}


@F.arrow_udf(from_arrow_type(KEPT))
def _kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([keep_words(text.as_py(), some.as_py()) for text, some in zip(texts, spans)], KEPT)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``) without the words in windows of ``WINDOW`` words
    that a document with a smaller ``doc_id`` also has: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the words left, joined by single spaces.

    Words lie between ASCII white space. Windows are judged on the texts as given, so a passage
    stays in the first of its documents only. Null texts have no words. Rows that share a
    ``doc_id`` don't repeat each other, and rows without one neither lose words nor count as
    references. Other columns are ignored.
    """
    spans = repeated_passages(docs).select(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"), "spans")
    same = (F.col("doc_id") == F.col("of_doc")) & (F.xxhash64("text") == F.col("of_text"))
    found = docs.select("doc_id", "text").join(spans, same, "left")
    return found.select("doc_id", _kept("text", "spans").alias("left")).select("doc_id", "left.*")


def unrepeated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document, with a digest of its words."""
    left = without_repeats(read_corpus(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
