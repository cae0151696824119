"""Benchmark passages in documents, found by shared character q-grams.

Benchmark items are cut into overlapping segments of two lengths. The short ones find leaked
parts of an item: an exact excerpt holds a whole one from ``PART_CHARS + PART_STEP - 1`` letters
and digits on, wherever it starts. The long ones find passages whose edits lie close together.
A segment of m characters that occurs in a text with at most k edits shares at least
m - q + 1 - k*q of its q-grams with it, and these lie on at most k + 1 neighbouring diagonals
(position in the text minus position in the segment). So shared q-grams are counted in
overlapping bands of diagonals, only bands that reach the bound are kept, and a banded
alignment decides on those. Case, punctuation and spacing don't matter.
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

GRAM = 8
SEGMENT_CHARS = 120
PART_CHARS = 60
PART_STEP = 30
MAX_EDIT_SHARE = 0.08
#: Items with fewer letters and digits are too common to tell anything.
MIN_CHARS = 32
BLOCK_CHARS = 2_000_000
#: Letters and digits of a text that are searched at once, and how many of them two pieces share.
PIECE_CHARS, PIECE_OVERLAP = 4096, 2 * SEGMENT_CHARS
TABLE_BITS = 22
LEAK_TYPE = "array<struct<item_id: long, start: int, end: int, edits: int>>"


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of the q-gram that starts at each position."""
    hashes, size, factor = codes.astype(np.uint64), 1, 0x9E3779B97F4A7C15
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = size * 2, factor * factor % 2**64
    return hashes * np.uint64(0xD6E8FEB86659FD93)


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


@dataclass(frozen=True)
class BenchmarkIndex:
    """q-grams of benchmark segments.

    ``segments`` has a padded row of codes per segment, ``budgets`` the edits allowed in each
    and ``bounds`` the q-grams that a text within the budget shares with it at least.
    ``windows`` holds pairs of a width and the fewest hits in it for segments of like sizes.
    """

    item_ids: np.ndarray
    segments: np.ndarray
    sizes: np.ndarray
    budgets: np.ndarray
    bounds: np.ndarray
    windows: list[tuple[int, int]]
    grams: np.ndarray
    gram_segments: np.ndarray
    gram_places: np.ndarray
    table: np.ndarray


def build_index(items: list[tuple[int, str]]) -> BenchmarkIndex:
    """Index (item_id, text) pairs; short and null texts are left out."""
    ids, parts = [], []
    for item_id, text in items:
        codes = letter_codes((text or "").strip(), "isalnum")[0]
        if len(codes) < MIN_CHARS:
            continue
        cuts = set()
        for size, step in ((SEGMENT_CHARS, SEGMENT_CHARS // 2), (PART_CHARS, PART_STEP)):
            last = max(len(codes) - size, 0)
            cuts |= {(start, min(start + size, len(codes))) for start in [*range(0, last, step), last]}
        # an item that repeats itself has few different segments
        different = {codes[start:end].tobytes(): (start, end) for start, end in sorted(cuts)}
        for start, end in different.values():
            ids.append(item_id)
            parts.append(codes[start:end])
    segments = np.zeros((len(parts), SEGMENT_CHARS), np.uint32)
    for row, part in zip(segments, parts):
        row[: len(part)] = part
    sizes = np.array([len(part) for part in parts], np.int64)
    grams = np.concatenate([np.empty(0, np.uint64), *map(gram_hashes, parts)])
    places = np.concatenate([np.empty(0, np.int64), *(np.arange(n - GRAM + 1) for n in sizes)])
    order = np.argsort(grams, kind="stable")
    table = np.zeros(1 << TABLE_BITS, bool)
    table[_slot(grams)] = True
    owners = np.repeat(np.arange(len(parts)), sizes - GRAM + 1)
    budgets = (sizes * MAX_EDIT_SHARE).astype(np.int64)
    bounds = sizes - GRAM + 1 - budgets * GRAM
    kinds = [sizes // 32 == kind for kind in np.unique(sizes // 32)]
    windows = [(int((sizes + budgets)[kind].max()), int(bounds[kind].min())) for kind in kinds]
    return BenchmarkIndex(
        np.array(ids, object), segments, sizes, budgets, bounds, windows,
        grams[order], owners[order], places[order], table,
    )


def _in_dense_windows(at: np.ndarray, index: BenchmarkIndex) -> np.ndarray:
    """Those of the hit positions ``at`` that lie in a window with enough hits for a segment."""
    keep = np.zeros(len(at), bool)
    for width, bound in index.windows:
        if len(at) >= bound:
            first = np.flatnonzero(at[bound - 1 :] - at[: len(at) - bound + 1] < width)
            edges = np.zeros(len(at) + 1, np.int64)
            edges[first] += 1
            edges[first + bound] -= 1
            keep |= np.cumsum(edges[:-1]) > 0
    return at[keep]


def dense_bands(hashes: np.ndarray, index: BenchmarkIndex) -> tuple[np.ndarray, np.ndarray]:
    """Segments and first diagonals of the bands that share enough q-grams with a text."""
    at = _in_dense_windows(np.flatnonzero(index.table[_slot(hashes)]), index)
    first, last = (np.searchsorted(index.grams, hashes[at], side) for side in ("left", "right"))
    counts = last - first
    entry = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    segment = index.gram_segments[entry]
    width = index.budgets[segment] + 1
    band = (np.repeat(at, counts) - index.gram_places[entry]) // width
    # each band covers two widths, so any k + 1 neighbouring diagonals share one
    keys = (np.append(segment, segment) << 40) + np.append(band, band - 1) + (1 << 39)
    keys, shared = np.unique(keys, return_counts=True)
    segment = keys >> 40
    enough = shared >= index.bounds[segment]
    segment = segment[enough]
    return segment, ((keys[enough] & ((1 << 40) - 1)) - (1 << 39)) * (index.budgets[segment] + 1)


def align(codes: np.ndarray, index: BenchmarkIndex, segment: np.ndarray, diagonal: np.ndarray):
    """Fewest edits that turn each segment into a part of the text near its band, and where
    that part ends. All segments advance together, one character at a time."""
    budget = int(index.budgets[segment].max())
    width = 4 * budget + 3
    low = diagonal - budget
    padded = np.pad(codes, (SEGMENT_CHARS + width, SEGMENT_CHARS + width))
    steps = np.arange(width)
    costs = np.zeros((len(segment), width), np.int64)
    final, ends = np.full(len(segment), SEGMENT_CHARS), np.zeros(len(segment), np.int64)
    for i in range(int(index.sizes[segment].max())):
        column = np.clip(low[:, None] + steps + i + SEGMENT_CHARS + width, 0, len(padded) - 1)
        changed = costs + (padded[column] != index.segments[segment, i][:, None])
        changed[:, :-1] = np.minimum(changed[:, :-1], costs[:, 1:] + 1)
        costs = np.minimum.accumulate(changed - steps, axis=1) + steps
        done = index.sizes[segment] == i + 1
        final[done] = costs[done].min(axis=1)
        ends[done] = low[done] + costs[done].argmin(axis=1) + i + 1
    return final, ends


def matches(codes: np.ndarray, index: BenchmarkIndex) -> list[tuple[int, int, int]]:
    """(segment, end, edits) of each segment within its budget in a piece of a text."""
    segment, diagonal = dense_bands(gram_hashes(codes), index)
    if not len(segment):
        return []
    edits, ends = align(codes, index, segment, diagonal)
    good = edits <= index.budgets[segment]
    return list(zip(segment[good].tolist(), ends[good].tolist(), edits[good].tolist()))


def find_leaks(text: str | None, index: BenchmarkIndex) -> list[tuple[int, int, int, int]]:
    """(item_id, start, end, edits) of each benchmark item with a segment in ``text``.

    ``start`` and ``end`` are positions in ``text`` around all segments of the item that were
    found, ``edits`` the fewest edits among the longest of them. Texts are searched in overlapping
    pieces, any segment lying whole in one of them. Equal pieces are searched once, which is soon
    the case in a text that repeats itself.
    """
    codes, places = letter_codes(text or "", "isalnum")
    if len(codes) < MIN_CHARS or not len(index.sizes):
        return []
    known: dict[bytes, list[tuple[int, int, int]]] = {}
    found: dict[int, tuple[int, int, int, int]] = {}
    for first in range(0, max(len(codes) - PIECE_OVERLAP, 1), PIECE_CHARS - PIECE_OVERLAP):
        piece = codes[first : first + PIECE_CHARS]
        content = piece.tobytes()
        if content not in known:
            known[content] = matches(piece, index)
        for segment, end, edits in known[content]:
            item_id, size = index.item_ids[segment], int(index.sizes[segment])
            end = first + min(max(end, 1), len(piece))
            span = int(places[max(end - size, 0)]), int(places[end - 1]) + 1
            start, stop, *best = found.get(item_id, (*span, -size, edits))
            found[item_id] = min(start, span[0]), max(stop, span[1]), *min(tuple(best), (-size, edits))
    return [(item_id, start, end, edits) for item_id, (start, end, _, edits) in found.items()]


def leaks(text: Column, index: BenchmarkIndex) -> Column:
    """Array of the benchmark passages in each text; empty for null and short texts."""

    @F.arrow_udf(LEAK_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        names = ("item_id", "start", "end", "edits")
        kind = pa.struct({"item_id": pa.int64()} | {name: pa.int32() for name in names[1:]})
        rows = [[dict(zip(names, leak)) for leak in find_leaks(text.as_py(), index)] for text in texts]
        return pa.array(rows, pa.list_(kind))

    return find(text)


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[BenchmarkIndex]:
    """Indexes of all benchmark items, in blocks of about ``block_chars`` characters. The
    driver holds one block at a time; each takes a pass over the documents."""
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield build_index([tuple(row) for row in items.select("item_id", "text").collect()])


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row and benchmark item found in it: ``doc_id``, ``item_id``,
    ``start``, ``end`` and ``edits``. Documents without leaks have no row."""
    found = [
        docs.select("doc_id", F.inline(leaks(F.col("text"), index))) for index in benchmark_blocks(benchmark)
    ]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    for index in benchmark_blocks(benchmark):
        docs = docs.where(F.size(leaks(F.col("text"), index)) == 0)
    return docs


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return leaked_passages(*(read_corpus(spark, base_dir, name) for name in ("documents", "benchmark")))
