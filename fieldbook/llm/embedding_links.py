"""Near-duplicate embeddings by tiled comparison in PCA order.

Vectors are scaled to length 1 and turned so that their leading dimensions hold most of the
variance. Sorted by their place along several of these they are cut into tiles. Two tiles are compared only if
their bounding boxes in the leading dimensions allow a cosine at the threshold, and only those
vectors of one tile are sent to the other that its box allows. Within a pair of tiles products
are summed over leading dimensions first; what the remaining ones can add is bounded by the
norms of the remaining parts, and comparison stops once no pair can reach the threshold.
Pairs that remain are decided in double precision on the vectors as given. Tiles are compared in
strips, and links are kept as a matrix of truth values, so many similar vectors take no more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.corpus import read_corpus
from fieldbook.llm.whitening import matrix, summed
from fieldbook.operators import connected_components
from fieldbook.session import cut_lineage

MIN_COSINE = 0.9
TILE_ROWS = 2048
STRIP_ROWS = 256
#: Boxes that the driver holds at most; more than that many full tiles of vectors get larger tiles.
MAX_TILES = 1 << 16
AXES_SAMPLE = 100_000
BOX_DIMS = 8
SLAB_DIMS = 16
#: Room for rounding in the bounds, which only rule pairs out.
SLACK = 1e-5
VECTOR_FIELDS = ("ids", "copies", "vectors")


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows as doubles of length 1."""
    rows = rows.astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, dims: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Axes of most variance first, as columns, and the spread along them.

    They come from about ``AXES_SAMPLE`` of the ``count`` vectors, chosen by hash; any axes give
    the same links."""

    def products(rows: np.ndarray) -> np.ndarray:
        rows = unit_rows(rows)
        return rows.T @ rows

    sample = vectors.where(F.pmod(F.xxhash64("embedding"), F.lit(count // AXES_SAMPLE + 1)) == 0)
    total = summed(sample.select(F.col("embedding").alias("vector")), dims * dims, products).reshape(dims, dims)
    values, axes = np.linalg.eigh(total / max(np.trace(total), 1))
    return axes[:, ::-1].copy(), np.sqrt(np.maximum(values[::-1], 1e-12))


def places(turned: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Sort keys that put vectors next to each other that are close along the leading axes: the
    first bit of their place on each axis, then the second ones and so on."""
    shares = 1 / (1 + np.exp(np.clip(-1.7 * turned[:, :BOX_DIMS] / spread[:BOX_DIMS], -50, 50)))
    steps, keys = (shares * 16).astype(np.int64).clip(0, 15), np.zeros(len(turned), np.int64)
    for bit in (3, 2, 1, 0):
        for axis in range(steps.shape[1]):
            keys = keys << 1 | steps[:, axis] >> bit & 1
    return keys


def linked(a: np.ndarray, b: np.ndarray, axes: np.ndarray, min_cosine: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have at least ``min_cosine``, as a matrix, in strips of rows."""
    found = np.zeros((len(a), len(b)), bool)
    turned_a, turned_b = (a @ axes).astype(np.float32), (b @ axes).astype(np.float32)
    cuts = range(SLAB_DIMS, axes.shape[1] + SLAB_DIMS, SLAB_DIMS)
    rest_a, rest_b = ([np.linalg.norm(x[:, cut:], axis=1) for cut in cuts] for x in (turned_a, turned_b))
    for start in range(0, len(a), STRIP_ROWS):
        strip = slice(start, start + STRIP_ROWS)
        products = np.zeros((len(a[strip]), len(b)), np.float32)
        for slab, cut in enumerate(cuts):
            products += turned_a[strip, cut - SLAB_DIMS : cut] @ turned_b[:, cut - SLAB_DIMS : cut].T
            near = products + rest_a[slab][strip, None] * rest_b[slab] >= min_cosine - SLACK
            if not near.any():
                break
        else:
            rows, columns = (np.flatnonzero(near.any(axis=axis)) for axis in (1, 0))
            exact = a[strip][rows] @ b[columns].T >= min_cosine
            found[start + rows[:, None], columns] = exact & near[np.ix_(rows, columns)]
    return found


def groups(found: np.ndarray, shift: int) -> np.ndarray:
    """First node reachable from each node. Rows are the nodes from 0 on, columns those from
    ``shift`` on, which may be the same."""
    n_rows, n_columns = found.shape
    labels = np.arange(max(n_rows, shift + n_columns), dtype=np.int32)
    columns, none = slice(shift, shift + n_columns), np.int32(len(labels))
    while True:
        after = labels.copy()
        for start in range(0, n_rows, STRIP_ROWS):
            strip = slice(start, min(start + STRIP_ROWS, n_rows))
            after[strip] = np.minimum(after[strip], np.where(found[strip], labels[columns], none).min(axis=1))
            after[columns] = np.minimum(after[columns], np.where(found[strip], labels[strip, None], none).min(axis=0))
        # the first node of a group follows its members, then all follow it
        np.minimum.at(after, labels, after.copy())
        after = after[after]
        if np.array_equal(after, labels):
            return labels
        labels = after


def build_tiles(vectors: DataFrame, axes: np.ndarray, spread: np.ndarray, tile_rows: int) -> DataFrame:
    """Cut vectors (``id``, ``copies``, ``embedding``) into tiles with their boxes."""

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = places(unit_rows(matrix(batch.column("embedding"))) @ axes, spread)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], [*batch.schema.names, "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held = TaskContext.get().partitionId() << 32, None

        def pack(part: pa.Table) -> pa.RecordBatch:
            rows = matrix(part["embedding"].combine_chunks())
            leading = (unit_rows(rows) @ axes)[:, :BOX_DIMS]
            box = np.stack([leading.min(axis=0), leading.max(axis=0)])
            packed = [part["id"].to_numpy(), part["copies"].to_numpy(), rows.astype(np.float32)]
            return pa.RecordBatch.from_arrays(
                [pa.array([tile], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in (box, *packed))],
                ["tile", "box", *VECTOR_FIELDS],
            )

        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            while held.num_rows >= tile_rows:
                yield pack(held.slice(0, tile_rows))
                held, tile = held.slice(tile_rows), tile + 1
        if held is not None and held.num_rows:
            yield pack(held)

    placed = vectors.mapInArrow(turn, "id long, copies long, embedding array<float>, place long")
    placed = cut_lineage(placed).repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    return placed.mapInArrow(cut, "tile long, box binary, ids binary, copies binary, vectors binary")


def tile_links(tiles: DataFrame, axes: np.ndarray, min_cosine: float) -> DataFrame:
    """Per pair of compared tiles and vector: ``id``, ``links`` (vectors found there, with
    copies) and ``other`` (one id for all that are connected there). The driver holds the boxes, at
    most about ``MAX_TILES``."""
    dims, reach = len(axes), 2 - 2 * min_cosine + SLACK
    kept = min(BOX_DIMS, dims)
    known = tiles.select("tile", "box").orderBy("tile").collect()
    numbers = np.array([row.tile for row in known], np.int64)
    boxes = np.frombuffer(b"".join(row.box for row in known)).reshape(-1, 2, kept)

    def unpack(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, copies = (np.frombuffer(row[prefix + name], np.int64) for name in VECTOR_FIELDS[:2])
        return ids, copies, np.frombuffer(row[prefix + "vectors"], np.float32).reshape(-1, dims)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, copies, vectors = unpack(row)
                low, high = np.frombuffer(row["box"]).reshape(2, kept)
                gaps = np.maximum(np.maximum(boxes[:, 0] - high, low - boxes[:, 1]), 0)
                leading = unit_rows(vectors) @ axes[:, :kept]
                for tile in np.flatnonzero(((gaps**2).sum(axis=1) <= reach) & (numbers > row["tile"])):
                    away = np.maximum(np.maximum(boxes[tile, 0] - leading, leading - boxes[tile, 1]), 0)
                    some = (away**2).sum(axis=1) <= reach
                    if some.any():
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([numbers[tile]])]
                            + [pa.array([x[some].tobytes()], pa.binary()) for x in (ids, copies, vectors)],
                            ["tile", *(f"visiting_{name}" for name in VECTOR_FIELDS)],
                        )

    def count(ids: np.ndarray, copies: np.ndarray, found: np.ndarray, shift: int) -> pa.RecordBatch:
        n_rows, n_columns = found.shape
        links = np.zeros(len(ids), np.int64)
        for start in range(0, n_rows, STRIP_ROWS):
            strip = slice(start, min(start + STRIP_ROWS, n_rows))
            weights = found[strip].astype(np.float64)
            links[strip] += (weights @ copies[shift : shift + n_columns]).astype(np.int64)
            if shift:
                links[shift:] += (copies[strip] @ weights).astype(np.int64)
        some = links > 0
        other = ids[groups(found, shift)] if some.any() else ids
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[some]), pa.array(links[some]), pa.array(other[some])], ["id", "links", "other"]
        )

    def compare_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, copies, vectors = unpack(row)
                vectors = unit_rows(vectors)
                found = linked(vectors, vectors, axes, min_cosine)
                np.fill_diagonal(found, False)
                yield count(ids, copies, found, 0)

    def compare_visiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, copies, vectors = unpack(row)
                more_ids, more_copies, more_vectors = unpack(row, "visiting_")
                found = linked(unit_rows(vectors), unit_rows(more_vectors), axes, min_cosine)
                yield count(np.append(ids, more_ids), np.append(copies, more_copies), found, len(ids))

    schema = "id long, links long, other long"
    visits = tiles.mapInArrow(
        visit, "tile long, visiting_ids binary, visiting_copies binary, visiting_vectors binary"
    )
    across = visits.join(tiles.drop("box"), "tile").mapInArrow(compare_visiting, schema)
    return tiles.mapInArrow(compare_own, schema).union(across)


def _links_of_length(unique: DataFrame, dims: int, count: int, min_cosine: float, tile_rows: int) -> DataFrame:
    """``embedding``, ``n_links`` and ``component_id`` of different vectors (``id``, ``copies``,
    ``embedding``) that all have ``dims`` components."""
    axes, spread = principal_axes(unique, dims, count)
    tiles = cut_lineage(build_tiles(unique, axes, spread, max(tile_rows, count // MAX_TILES)))
    found = cut_lineage(tile_links(tiles, axes, min_cosine))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    return (
        unique.join(links, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )


def embedding_links(vectors: DataFrame, min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of each row of ``vectors``.

    Two vectors of one length are linked if their cosine is at least ``min_cosine``; ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest ``vec_id`` reachable.
    Vectors that are null, empty or zero or that hold null or non-finite components link with
    nothing, and neither do rows without a ``vec_id``. Equal vectors are compared once. Each
    length takes a comparison of its own. Other columns are ignored.
    """
    x = F.col("embedding")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.select("vec_id", x.cast("array<float>").alias("embedding"))
    # zero has one sign, so that equal vectors are equal keys
    key = F.when(usable & F.col("vec_id").isNotNull(), F.transform(x, lambda v: v + F.lit(0.0).cast("float")))
    rows = cut_lineage(rows.select("vec_id", key.alias("embedding")))
    unique = rows.where("embedding IS NOT NULL").groupBy("embedding")
    unique = cut_lineage(unique.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).select("id", "copies", "embedding"))
    size = F.size("embedding")
    lengths = unique.groupBy(size.alias("dims")).agg(F.count("*")).orderBy("dims").collect()
    named = unique.select("embedding", F.col("copies").alias("n_links"), F.col("id").alias("component_id")).limit(0)
    for number, (dims, count) in enumerate(lengths):
        part = unique.where(size == dims) if len(lengths) > 1 else unique
        links = _links_of_length(part, dims, count, min_cosine, tile_rows)
        named = named.union(links) if number else links
    return rows.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def vector_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and component of every embedding; the first of each component is kept."""
    found = embedding_links(read_corpus(spark, base_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
