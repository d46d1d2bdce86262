"""Near-duplicate embeddings: an exact cosine join in tiles, on dimensions in PCA order.

Rotated to principal axes, most of a vector's length lies in its leading
dimensions. A tile multiplies those first; what the others can still add is
bounded by the lengths of the remainders, and pairs that can't reach the
threshold are dropped before the other dimensions are read. Tiles follow the
first principal coordinate, and a vector is sent only to tiles near enough on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillwise.llm.components import components, local_components
from refillwise.llm.storage import stored
from refillwise.llm.sums import partition_sums

TILE_ROWS = 4096
STRIP_ROWS = 256
ROUNDING = 1e-9


def _unit_rows(vectors: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows of doubles, and the same at length 1."""
    flat = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten()
    rows = flat.to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    # Large or tiny components would overflow or vanish when squared.
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return scaled, scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def similar_pairs(rows: tuple, others: tuple, lead: int, least: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs with cosine >= ``least``; each side is (scaled vectors, unit vectors in PCA order).

    With ``same``, both sides are one tile and each pair is given once.
    """
    (raw_a, a), (raw_b, b) = rows, others
    rest_a, rest_b = (np.sqrt((x[:, lead:] ** 2).sum(axis=1)) for x in (a, b))
    for start in range(0, len(a), STRIP_ROWS):
        strip = slice(start, start + STRIP_ROWS)
        partial = a[strip, :lead] @ b[:, :lead].T
        i, j = np.nonzero(partial + np.outer(rest_a[strip], rest_b) >= least - ROUNDING)
        if same:
            i, j = i[j > i + start], j[j > i + start]
        if 8 * len(i) > partial.size:
            cosine = (partial + a[strip, lead:] @ b[:, lead:].T)[i, j]
        else:
            cosine = partial[i, j] + np.einsum("ij,ij->i", a[i + start, lead:], b[j, lead:])
        i += start
        # At the threshold itself the vectors as given decide.
        close = np.flatnonzero(np.abs(cosine - least) < ROUNDING)
        x, y = raw_a[i[close]], raw_b[j[close]]
        cosine[close] = (x * y).sum(axis=1) / np.sqrt((x**2).sum(axis=1) * (y**2).sum(axis=1))
        linked = cosine >= least
        yield i[linked], j[linked]


def _principal_axes(vectors: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """Axes by falling variance, and how many hold most of it."""

    def products(total: np.ndarray, batch: pa.RecordBatch) -> None:
        unit = _unit_rows(batch.column("vector"), size)[1]
        total += (unit.T @ unit).ravel()

    values, axes = np.linalg.eigh(partition_sums(vectors.select("vector"), size * size, products).reshape(size, size))
    share = np.cumsum(values[::-1]) / max(values.sum(), 1e-300)
    return axes[:, ::-1], min(size, max(8, int(np.searchsorted(share, 0.6)) + 1))


def _tile_links(vectors: DataFrame, size: int, least: float, tile_rows: int) -> DataFrame:
    """Rows (a, b, n): with b, a link that connects two vectors; without, n vectors linked with a in one tile."""
    axes, lead = _principal_axes(vectors, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = _unit_rows(batch.column("vector"), size)[1] @ axes[:, 0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first)], [*batch.schema.names, "first"])

    placed = stored(vectors.mapInArrow(place, "node long, n long, vector array<double>, first double"), "placed-vectors")
    n_tiles = -(-placed.count() // tile_rows)
    cuts = sorted(set(placed.approxQuantile("first", [i / n_tiles for i in range(1, n_tiles)], 0.1 / n_tiles))) if n_tiles > 1 else []
    # Unit vectors with this cosine are no further apart, on any axis, than:
    reach = float(np.sqrt(max(2 - 2 * least, 0))) + ROUNDING
    edges = F.array(*map(F.lit, cuts)).cast("array<double>")
    tile_of = lambda x: F.size(F.filter(edges, lambda cut: cut <= x))
    tiled = placed.withColumns({"tile": tile_of(F.col("first")), "low": tile_of(F.col("first") - reach), "high": tile_of(F.col("first") + reach)})
    # A vector goes only to those pairs of its tile with another that may hold a partner within reach.
    pairs = F.expr("""explode(concat(
        transform(sequence(low, tile), t -> struct(t as left, tile as right)),
        filter(transform(sequence(tile, high), t -> struct(tile as left, t as right)), p -> p.right > p.left)))""")
    dealt = tiled.select("node", "n", "vector", "tile", pairs.alias("pair")).select("node", "n", "vector", "tile", "pair.*")

    def compare(table: pa.Table) -> pa.Table:
        left, right = table.column("left")[0].as_py(), table.column("right")[0].as_py()
        sides = [table.filter(pa.array(table.column("tile").to_numpy() == t)) for t in (left, right)]
        node, n = ([side.column(c).to_numpy() for side in sides] for c in ("node", "n"))
        rows = [(raw, unit @ axes) for raw, unit in (_unit_rows(side.column("vector"), size) for side in sides)]
        linked = [np.zeros(len(x), np.int64) for x in node]
        if left == right:
            linked[1] = linked[0]
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, j in similar_pairs(*rows, lead, least, left == right):
            np.add.at(linked[0], i, n[1][j])
            np.add.at(linked[1], j, n[0][i])
            x, y = local_components(node[0][i], node[1][j])
            a.append(x[x != y])
            b.append(y[x != y])
        a, b = local_components(np.concatenate(a), np.concatenate(b))
        a, b = a[a != b], b[a != b]
        counts = [(x[c > 0], c[c > 0]) for x, c in zip(node, linked[: 1 if left == right else 2])]
        return pa.table({
            "a": np.concatenate([a, *(x for x, _ in counts)]),
            "b": pa.array([*b.tolist(), *[None] * sum(len(x) for x, _ in counts)], pa.int64()),
            "n": np.concatenate([np.zeros(len(a), np.int64), *(c for _, c in counts)]),
        })

    return dealt.groupBy("left", "right").applyInArrow(compare, "a long, b long, n long")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Per row of vec_id and embedding: vec_id, n_links, component_id and kept.

    Vectors link when their cosine in double precision is at least ``least``
    (above 0). n_links counts the other rows linked directly; component_id is the
    smallest vec_id that links reach, itself included; kept marks the row that
    names its component. Only vectors with equally many components can link, so
    each such size is compared on its own. Vectors that are null, empty, zero or
    hold a null or non-finite component link with nothing. Equal vectors are
    compared once and counted as often as they occur. Other columns, labels too,
    are ignored.
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = F.expr(f"coalesce(size(embedding) > 0 and {finite} and exists(embedding, x -> x <> 0), false)")
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding").cast("array<double>")).alias("vector"))
    rows = rows.withColumn("node", F.expr("if(vector is null, null, xxhash64(vector))"))
    distinct = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("n"), F.min("vec_id").alias("low"), F.first("vector").alias("vector"))
    distinct = stored(distinct.withColumn("size", F.size("vector")), "distinct-vectors")
    found = vectors.sparkSession.createDataFrame([], "a long, b long, n long")
    for (size,) in distinct.groupBy("size").count().where("count > 1").select("size").orderBy("size").collect():
        same_size = distinct.where(F.col("size") == size).select("node", "n", "vector")
        found = found.unionByName(stored(_tile_links(same_size, size, least, tile_rows), "vector-links"))
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("linked"))
    groups = components(found.where("b is not null").select("a", "b"))
    named = distinct.select("node", "n", "low").join(counts, "node", "left").join(groups, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("low").alias("lowest"))
    named = named.join(lowest, "component").select("node", F.expr("n - 1 + coalesce(linked, 0)").alias("links"), "lowest")
    out = rows.select("vec_id", "node").join(named, "node", "left")
    out = out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("lowest", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
