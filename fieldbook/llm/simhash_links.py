"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered hierarchical index.

A fingerprint summarizes the word shingles of a text in 64 bits; near-duplicates differ in
few of them. The index finds all fingerprints within a few bits of each other:

* Equal fingerprints are one entry from the start, so copies cost nothing further.
* The entries are sorted by Gray rank, which puts entries with common bits next to each
  other, and cut into leaves. The bits that all entries of a leaf share form its upper node:
  a mask and the masked bits.
* An entry visits a leaf only if it differs from the masked bits by no more than the limit,
  and whole leaves are ruled out the same way by comparing their upper nodes.
* Inside a leaf the same test runs on short runs of entries before the entries themselves.

Work per task is bounded by the leaf size, however many documents are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.components import spanning_labels
from fieldbook.llm.corpus import read_corpus
from fieldbook.operators import connected_components
from fieldbook.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
LEAF_ENTRIES = 4096
RUN_ENTRIES = 32
MAX_LEAVES = 1 << 16

# constants of the XXH64 hash function
PRIMES = [np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261,
)]
LEAF_SCHEMA = "leaf long, mask long, bits long, prints binary, ids binary"


def _rotate(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = SEED) -> np.ndarray:
    """XXH64 of each ``data[start:end]``, computed for all slices at once.

    Slices of 32 bytes or more take the library's function one by one.
    """
    p1, p2, p3, p4, p5 = PRIMES
    words = np.ndarray((len(data) + 1,), "<u8", data + bytes(8), strides=(1,))
    sizes = ends - starts
    out = sizes.astype(np.uint64) + np.uint64(seed) + p5
    for at in (0, 8, 16):
        some = np.flatnonzero(sizes >= at + 8)
        lane = _rotate(words[starts[some] + at] * p2, 31) * p1
        out[some] = _rotate(out[some] ^ lane, 27) * p1 + p4
    some = np.flatnonzero(sizes & 4)
    lane = words[starts[some] + (sizes[some] & ~7)] & np.uint64(0xFFFFFFFF)
    out[some] = _rotate(out[some] ^ (lane * p1), 23) * p2 + p3
    for at in range(3):
        some = np.flatnonzero((sizes & 3) > at)
        byte = words[starts[some] + (sizes[some] & ~3) + at] & np.uint64(0xFF)
        out[some] = _rotate(out[some] ^ (byte * p5), 11) * p1
    out = (out ^ (out >> np.uint64(33))) * p2
    out = (out ^ (out >> np.uint64(29))) * p3
    out ^= out >> np.uint64(32)
    for i in np.flatnonzero(sizes >= 32):
        out[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]], seed)
    return out


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    # sums of up to 255 rows fit in a byte
    sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(sums * 2 > len(bits), bitorder="little").view("<u8")[0])


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: ASCII letters in lower case, words between ASCII white space,
    shingles of ``shingle_words`` words with repeats. A shorter text is one shingle; a null
    text or one without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
    last = max(len(words) - shingle_words, 0)
    return majority_bits(hash_slices(data, starts[: last + 1], ends[min(shingle_words, len(words)) - 1 :]))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column, as long."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        prints = np.array([text_fingerprint(text.as_py(), shingle_words) for text in texts], np.uint64)
        return pa.array(prints.view(np.int64))

    return of(text)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Positions of unsigned 64-bit numbers in the reflected binary Gray order."""
    for by in (1, 2, 4, 8, 16, 32):
        prints = prints ^ (prints >> np.uint64(by))
    return prints


def _gray_order(column: Column) -> Column:
    """Sort key of a long column by Gray rank."""
    for by in (1, 2, 4, 8, 16, 32):
        column = column.bitwiseXOR(F.shiftrightunsigned(column, by))
    return column.bitwiseXOR(F.lit(-(2**63)))  # longs sort as signed numbers


def upper_node(prints: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mask of the bits that the entries of each run share, and those bits."""
    ones, any_ones = np.bitwise_and.reduceat(prints, starts), np.bitwise_or.reduceat(prints, starts)
    return ones | ~any_ones, ones


def _distance(bits_a, mask_a, bits_b, mask_b) -> np.ndarray:
    """Least number of bits in which entries below two nodes differ, for all pairs."""
    return np.bitwise_count((bits_a[:, None] ^ bits_b[None, :]) & mask_a[:, None] & mask_b[None, :])


def close_pairs(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of ``a`` and ``b`` within ``max_bits`` bits; both are in Gray order."""
    runs_a, runs_b = np.arange(0, len(a), RUN_ENTRIES), np.arange(0, len(b), RUN_ENTRIES)
    (mask_a, bits_a), (mask_b, bits_b) = upper_node(a, runs_a), upper_node(b, runs_b)
    near_a, near_b = np.nonzero(_distance(bits_a, mask_a, bits_b, mask_b) <= max_bits)
    found = [(np.empty(0, np.int64),) * 2]
    entry = np.arange(RUN_ENTRIES)
    for at in range(0, len(near_a), 1024):
        i = np.minimum(runs_a[near_a[at : at + 1024], None] + entry, len(a) - 1)
        j = np.minimum(runs_b[near_b[at : at + 1024], None] + entry, len(b) - 1)
        pair, x, y = np.nonzero(np.bitwise_count(a[i][:, :, None] ^ b[j][:, None, :]) <= max_bits)
        found.append((i[pair, x], j[pair, y]))
    return tuple(map(np.concatenate, zip(*found)))


def build_leaves(entries: DataFrame, leaf_entries: int) -> DataFrame:
    """Cut entries (``print``, ``id``) into leaves of the index."""

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held = pa.table({"print": pa.array([], pa.int64()), "id": pa.array([], pa.int64())})

        def leaf(part: pa.Table) -> pa.RecordBatch:
            prints = part["print"].to_numpy().view(np.uint64)
            mask, bits = upper_node(prints, np.array([0]))
            return pa.RecordBatch.from_pydict({
                "leaf": pa.array([number], pa.int64()),
                "mask": pa.array(mask.view(np.int64)),
                "bits": pa.array(bits.view(np.int64)),
                "prints": pa.array([prints.tobytes()], pa.binary()),
                "ids": pa.array([part["id"].to_numpy().tobytes()], pa.binary()),
            })

        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch.select(["print", "id"])])])
            while held.num_rows >= leaf_entries:
                yield leaf(held.slice(0, leaf_entries))
                held, number = held.slice(leaf_entries), number + 1
        if held.num_rows:
            yield leaf(held)

    order = _gray_order(F.col("print"))
    return entries.repartitionByRange(order).sortWithinPartitions(order).mapInArrow(leaves, LEAF_SCHEMA)


def index_links(leaves: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``-``b`` between ids that connect all entries within ``max_bits`` bits.

    The driver holds the upper nodes, at most about ``MAX_LEAVES`` rows of three numbers.
    """
    nodes = np.array(leaves.select("leaf", "mask", "bits").orderBy("leaf").collect(), dtype=np.int64).reshape(-1, 3)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf_of, masks, shared = nodes[:, 0], nodes[:, 1].view(np.uint64), nodes[:, 2].view(np.uint64)
        for batch in batches:
            for row in batch.to_pylist():
                prints = np.frombuffer(row["prints"], np.uint64)
                ids = np.frombuffer(row["ids"], np.int64)
                own = np.array([row["mask"]]).view(np.uint64), np.array([row["bits"]]).view(np.uint64)
                near = _distance(own[1], own[0], shared, masks)[0] <= max_bits
                for node in np.flatnonzero(near & (leaf_of >= row["leaf"])):
                    some = np.bitwise_count((prints ^ shared[node]) & masks[node]) <= max_bits
                    if some.any():
                        yield pa.RecordBatch.from_pydict({
                            "leaf": pa.array([leaf_of[node]], pa.int64()),
                            "visitor_prints": pa.array([prints[some].tobytes()], pa.binary()),
                            "visitor_ids": pa.array([ids[some].tobytes()], pa.binary()),
                        })

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, others = (np.frombuffer(row[n], np.uint64) for n in ("prints", "visitor_prints"))
                ids = np.concatenate([np.frombuffer(row[n], np.int64) for n in ("ids", "visitor_ids")])
                i, j = close_pairs(own, others, max_bits)
                labels = ids[spanning_labels(len(ids), i, j + len(own))]
                linked = labels != ids
                if linked.any():
                    yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(labels[linked])], ["a", "b"])

    visiting = leaves.mapInArrow(visits, "leaf long, visitor_prints binary, visitor_ids binary")
    return visiting.join(leaves, "leaf").mapInArrow(compare, "a long, b long")


def simhash_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, leaf_entries: int = LEAF_ENTRIES
) -> DataFrame:
    """The rows of ``docs`` with ``fingerprint`` (long) and ``component_id`` in place of ``text``.

    Two documents are linked if their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest ``doc_id`` reachable over links. Every row is kept,
    repeated ones too; rows that share only their ``doc_id`` are not linked. ``doc_id`` can have
    any type with an order. Rows with a null ``doc_id`` join a component but never name it,
    unless no other row is in it, which leaves it null. Other columns are kept.
    """
    prints = docs.drop("component_id").withColumn("fingerprint", fingerprint(F.col("text"), shingle_words))
    prints = cut_lineage(prints.drop("text"))
    entries = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    # fingerprints are the nodes, as different ones can share a doc_id
    nodes = entries.select(F.col("fingerprint").alias("print"), F.col("fingerprint").alias("id"))
    leaves = cut_lineage(build_leaves(nodes, max(leaf_entries, entries.count() // MAX_LEAVES)))
    components = connected_components(index_links(leaves, max_bits))
    grouped = entries.join(components, entries["fingerprint"] == components["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group")
    )
    grouped = cut_lineage(grouped)
    names = cut_lineage(grouped.groupBy("group").agg(F.min("least").alias("component_id")))
    named = grouped.join(names, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint", "left").select(*prints.columns, "component_id")


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint (hex) and component of every document."""
    found = simhash_components(read_corpus(spark, base_dir, "documents").select("doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
