"""Near-duplicate vectors by an epsilon grid order join.

Vectors are scaled to length one, so a cosine is a distance. A grid as wide as
the greatest distance that still links is laid over their leading principal
axes, and the vectors are sorted by grid cell. The sorted sequence is cut into
intervals. Two intervals can hold a link only if their cells touch on every axis,
so they are joined only then, and again only those tiles of them whose real
bounds are near enough. Within a tile pair, a matrix product gives all cosines.

The axes come from a bounded sample. They decide what is skipped, never what is
found: skipped blocks are provably too distant. Vectors without structure on
their leading axes are hardly skipped, and the join then takes a time that grows
with the square of their number.

Equal vectors are compared once. An interval is joined by one task that holds it
and reads the others in small batches. Tasks count links and report one link per
vector, so large groups of copies never become all their pairs.

Vectors that are null, zero or hold null or non-finite components link with
nothing, and neither do rows without an id. Only vectors of the same length are
compared. Rows that share an id are separate vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebands.llm.components import components
from pricebands.llm.scratch import Scratch

# Vectors that the principal axes are taken from.
AXES_SAMPLE = 4096
GRID_AXES = 8
INTERVAL_BYTES = 4 << 20
TILE_ROWS = 512
# Cosines in single precision are nearer to the true ones than this.
ROUNDING = 1e-4


def _units(vectors: list[bytes]) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    rows = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(vec_id, vector): the components as bytes, null if the vector can't link."""
    for batch in batches:
        column = batch.column(1)
        flat = np.nan_to_num(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64),
                             nan=np.inf)
        ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        parts = np.split(flat, ends[:-1]) if len(ends) else []
        packed = [part.tobytes() if part.any() and np.isfinite(part).all() else None for part in parts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())],
                                         ["vec_id", "vector"])


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """The leading principal axes, as columns, of a sample of the vectors."""
    sample = [bytes(row.vector) for row in vectors.orderBy("content").limit(AXES_SAMPLE)
              .select("vector").collect()]
    sizes = [len(one) for one in sample]
    rows = _units([one for one in sample if len(one) == max(set(sizes), key=sizes.count)])
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1][:, :GRID_AXES]


class Tile:
    """A few hundred vectors of equal length that follow each other in grid order."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray, places: np.ndarray,
                 units: np.ndarray, axes: np.ndarray):
        self.nodes, self.copies, self.places, self.units = nodes, copies, places, units
        self.single = units.astype(np.float32)
        shared = min(len(axes), units.shape[1])
        along = units[:, :shared] @ axes[:shared]
        self.low, self.high = along.min(axis=0), along.max(axis=0)

    def links(self, other: Tile, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """The rows of both tiles that are linked."""
        none = np.zeros(0, np.int64)
        if self.units.shape[1] != other.units.shape[1]:
            return none, none
        gaps = np.maximum(0, np.maximum(self.low - other.high, other.low - self.high))
        if gaps @ gaps > 2 - 2 * similarity + ROUNDING:
            return none, none
        cosines = self.single @ other.single.T
        here, there = np.nonzero(cosines >= similarity - ROUNDING)
        close = np.flatnonzero(cosines[here, there] < similarity + ROUNDING)
        exact = np.einsum("ij,ij->i", self.units[here[close]], other.units[there[close]])
        wrong = close[exact < similarity]
        return np.delete(here, wrong), np.delete(there, wrong)


def tiles(nodes: np.ndarray, copies: np.ndarray, vectors: list[bytes], axes: np.ndarray,
          first: int = 0) -> Iterator[Tile]:
    """Rows in tiles; `places` numbers them from `first`."""
    sizes = np.array([len(one) for one in vectors])
    for size in np.unique(sizes):
        alike = np.flatnonzero(sizes == size)
        for start in range(0, len(alike), TILE_ROWS):
            at = alike[start:start + TILE_ROWS]
            yield Tile(nodes[at], copies[at], at + first, _units([vectors[k] for k in at]), axes)


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining rows a[k] and b[k]; the least row names its class."""
    while True:
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return labels
        np.minimum.at(labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b]))
        while (labels[labels] != labels).any():
            labels = labels[labels]


class Interval:
    """The interval that a task holds, and the links found with it."""

    def __init__(self, axes: np.ndarray, similarity: float):
        self.axes, self.similarity = axes, similarity
        self.tiles: list[Tile] = []
        self.nodes = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.labels = np.zeros(0, np.int64)

    def add(self, nodes: np.ndarray, copies: np.ndarray, vectors: list[bytes]) -> None:
        """More vectors of the interval itself, joined with those before them."""
        new = list(tiles(nodes, copies, vectors, self.axes, len(self.nodes)))
        self.nodes = np.concatenate([self.nodes, nodes])
        self.counts = np.concatenate([self.counts, np.zeros(len(nodes), np.int64)])
        self.labels = np.concatenate([self.labels, np.arange(len(self.labels), len(self.nodes))])
        pairs = [*[(old, one) for old in self.tiles for one in new], *combinations(new, 2)]
        for one, other in [*pairs, *[(one, one) for one in new]]:
            here, there = one.links(other, self.similarity)
            if one is other:
                here, there = here[here != there], there[here != there]
            np.add.at(self.counts, one.places[here], other.copies[there])
            if one is not other:
                np.add.at(self.counts, other.places[there], one.copies[here])
            self.labels = unite(self.labels, one.places[here], other.places[there])
        self.tiles += new

    def meet(self, nodes: np.ndarray, copies: np.ndarray, vectors: list[bytes]) -> pa.RecordBatch:
        """The links of another interval's vectors with this one."""
        counts, partners = np.zeros(len(nodes), np.int64), np.full(len(nodes), -1)
        for other in tiles(nodes, copies, vectors, self.axes):
            for one in self.tiles:
                here, there = one.links(other, self.similarity)
                if not len(here):
                    continue
                here, there = one.places[here], other.places[there]
                np.add.at(self.counts, here, copies[there])
                np.add.at(counts, there, self.copies_at(one, here))
                partners[there] = np.where(partners[there] < 0, here, partners[there])
                self.labels = unite(self.labels, here, partners[there])
        linked = np.flatnonzero(counts)
        return self._rows(nodes[linked], self.nodes[partners[linked]], counts[linked])

    def copies_at(self, one: Tile, places: np.ndarray) -> np.ndarray:
        return one.copies[np.searchsorted(one.places, places)]

    def own(self) -> pa.RecordBatch:
        """The link counts of the interval's own vectors, once it has met all others."""
        linked = np.flatnonzero(self.counts)
        return self._rows(self.nodes[linked], self.nodes[self.labels[linked]], self.counts[linked])

    @staticmethod
    def _rows(nodes: np.ndarray, others: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(others), pa.array(counts)],
                                          ["a", "b", "n_links"])


def _in_grid_order(groups: DataFrame, axes: np.ndarray, width: float, scratch: Scratch) -> DataFrame:
    """groups with their grid cells and the number of their interval."""
    def celled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            cells = np.zeros((len(vectors), GRID_AXES), np.int32)
            for tile in tiles(*np.zeros((2, len(vectors)), np.int64), vectors, axes):
                shared = min(len(axes), tile.units.shape[1])
                found = np.floor(tile.units[:, :shared] @ axes[:shared] / width)
                cells[tile.places, :found.shape[1]] = found
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *[pa.array(column) for column in cells.T]],
                [*batch.schema.names, *axis_names])

    axis_names = [f"cell{k}" for k in range(GRID_AXES)]
    with_cells = scratch.keep(groups.mapInArrow(celled, ", ".join(
        ["node bigint, copies bigint, vector binary", *[f"{name} int" for name in axis_names]])))
    # Vectors of one cell may be many; their ids spread them over partitions.
    order = [*axis_names, "node"]
    placed = scratch.keep(with_cells.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("place", F.monotonically_increasing_id()))
    scratch.drop(with_cells)
    # One row per partition: the vectors in all partitions before it.
    part = F.shiftright("place", 33)
    before = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    rows = max(TILE_ROWS, INTERVAL_BYTES // (8 * len(axes)))
    position = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.join(before, part == F.col("part")).select(
        "node", "copies", "vector", *axis_names, F.floor(position / rows).alias("interval"))


def _near_intervals(ordered: DataFrame) -> DataFrame:
    """(interval, owners): the intervals that each one must be compared with.

    Of two intervals, one is the owner; owners are chosen so that all have about
    as many.
    """
    names = [name for name in ordered.columns if name.startswith("cell")]
    boxes = ordered.groupBy("interval").agg(
        *[F.min(name).alias(f"low_{name}") for name in names],
        *[F.max(name).alias(f"high_{name}") for name in names])
    first = names[0]
    one = boxes.withColumn("at", F.explode(F.sequence(f"low_{first}", f"high_{first}")))
    two = boxes.withColumn("at", F.explode(F.sequence(F.col(f"low_{first}") - 1,
                                                      F.col(f"high_{first}") + 1)))
    a, b = one.alias("a"), two.alias("b")
    near = F.col("a.interval") < F.col("b.interval")
    for name in names:
        near &= ((F.col(f"a.low_{name}") - F.col(f"b.high_{name}") <= 1)
                 & (F.col(f"b.low_{name}") - F.col(f"a.high_{name}") <= 1))
    even = (F.col("a.interval") + F.col("b.interval")) % 2 == 0
    pairs = a.join(b, "at").where(near).select(
        F.when(even, F.col("a.interval")).otherwise(F.col("b.interval")).alias("owner"),
        F.when(even, F.col("b.interval")).otherwise(F.col("a.interval")).alias("interval"))
    return pairs.groupBy("interval").agg(F.collect_set("owner").alias("owners"))


def similar_vectors(vectors: DataFrame, scratch: Scratch, similarity: float = 0.9,
                    vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of vectors.

    n_links counts the other rows with a cosine of at least `similarity`.
    component_id is the least id that links lead to, and rows that have it are kept.
    """
    packed = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), vector).mapInArrow(
        _packed, "vec_id bigint, vector binary")
    rows = scratch.keep(packed.withColumn("content", F.unhex(F.md5("vector"))))
    full = rows.where("vec_id is not null and content is not null")
    groups = scratch.keep(full.groupBy("content").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"),
        F.first("vector").alias("vector")))
    if groups.isEmpty():
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    axes = principal_axes(groups)
    ordered = scratch.keep(_in_grid_order(groups.select("node", "copies", "vector"), axes,
                                          (2 - 2 * similarity) ** 0.5, scratch))
    others = ordered.join(_near_intervals(ordered), "interval").select(
        F.explode("owners").alias("owner"), "interval", "node", "copies", "vector")
    own = ordered.select(F.col("interval").alias("owner"), F.lit(-1).cast("bigint").alias("interval"),
                         "node", "copies", "vector")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, held = None, None
        for batch in batches:
            keys = np.array([batch.column("owner"), batch.column("interval")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(start, end - start)
                content = [part.column(name).to_numpy() for name in ("node", "copies")]
                if keys[0, start] != owner:
                    if held:
                        yield held.own()
                    owner, held = keys[0, start], Interval(axes, similarity)
                bytes_of = part.column("vector").to_pylist()
                if keys[1, start] < 0:
                    held.add(*content, bytes_of)
                else:
                    yield held.meet(*content, bytes_of)
        if held:
            yield held.own()

    found = scratch.keep(own.unionAll(others).repartition("owner")
                         .sortWithinPartitions("owner", "interval")
                         .mapInArrow(joined, "a bigint, b bigint, n_links bigint"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    classes = components(found.where("a != b").select("a", "b"), scratch)
    known = (groups.select("content", "node", "copies").join(counts, "node", "left")
             .join(classes, "node", "left").select(
        "content", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")))
    content = F.when(F.col("vec_id").isNotNull(), F.col("content")).alias("content")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", content).join(known, "content", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
