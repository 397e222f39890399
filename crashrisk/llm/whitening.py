"""Whitening of embeddings from exact sums of products.

Vectors become whole numbers. Each task cuts them into bits and packs one bit of
one dimension over all rows of a block into 64-bit words, so that an AND and a
count of ones multiply a whole block at once. The weighted counts add up to exact
sums of products whatever the order of tasks. They are centred as whole numbers,
too, and only the covariance that comes out is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashrisk.workspace import materialize

#: Rows that are multiplied at once; a multiple of 64.
BLOCK = 4096
#: Entries beyond this count as this, so that sums of products fit Spark's widest decimal.
LARGEST = float(2**36)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, steps: int, origin: int) -> DataFrame:
    """``id`` and ``x``, floor(``steps`` x entry) + ``origin``, of the vectors whose entries are all finite numbers.

    Vectors of another length than the most frequent one (of several, the longest) are left out.
    """

    def bounded(c: Column) -> Column:
        return F.least(F.greatest(c.cast("double"), F.lit(-LARGEST)), F.lit(LARGEST))

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where("size(v) > 0")
    rows = rows.where(F.forall("v", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c)))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = rows.where(F.size("v") == (usual["n"] if usual else 0))
    return rows.select("id", F.transform("v", lambda c: F.floor(bounded(c) * steps) + origin).alias("x"))


def block_products(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of ``x`` (whole numbers, one column a dimension) of the products of every two columns."""
    least = x.min(axis=0)
    y = x - least
    bits = max(int(y.max()).bit_length(), 1)
    exact = np.int64 if 2 * bits + BLOCK.bit_length() < 63 else object
    planes = np.zeros((x.shape[1], bits, -(-len(x) // 64) * 8), np.uint8)
    for b in range(bits):
        packed = np.packbits((y >> b & 1).astype(bool), axis=0).T
        planes[:, b, : packed.shape[1]] = packed
    planes = planes.view(np.uint64)
    weights = np.array([1 << b for b in range(bits)], exact)
    products = np.zeros((x.shape[1], x.shape[1]), exact)
    for i in range(len(products)):
        for b in range(bits):
            common = np.bitwise_count(planes[i:] & planes[i, b]).sum(axis=2, dtype=np.int64)
            products[i, i:] += (common.astype(exact) @ weights) * weights[b]
    products = np.triu(products) + np.triu(products, 1).T
    least, sums = least.astype(object), y.sum(axis=0).astype(object)
    return products + np.outer(least, sums) + np.outer(sums, least) + len(x) * np.outer(least, least)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def products_of_dimensions(whole: DataFrame) -> list[list[int]]:
    """Sums over all rows of the products of every two dimensions; a last dimension is 1 in each row.

    So the last row has each dimension's sum, and the number of rows. The size
    of what reaches the driver depends on the length of the vectors only.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = np.pad(_matrix(batch.column(0)), ((0, 0), (0, 1)), constant_values=1)
                total = total + sum(block_products(x[at : at + BLOCK]) for at in range(0, len(x), BLOCK))
        if not isinstance(total, int):
            values = [[Decimal(int(v)) for v in row[i:]] for i, row in enumerate(total)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(values, pa.list_(pa.decimal128(38, 0)))], ["i", "products"])

    parts = whole.select("x").mapInArrow(rows, "i int, products array<decimal(38,0)>")
    sums = parts.select("i", F.posexplode("products").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v"))
    found = {(r["i"], r["i"] + r["j"]): int(r["v"]) for r in sums.toLocalIterator()}
    size = max((j for _, j in found), default=-1) + 1
    return [[found[min(i, j), max(i, j)] for j in range(size)] for i in range(size)]


def principal_components(products: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues of the covariance (divisor n) and the unit eigenvectors as columns, from ``products_of_dimensions``."""
    *_, sums = products
    *sums, n = sums
    covariance = [[(n * products[i][j] - a * b) / (n * n) for j, b in enumerate(sums)] for i, a in enumerate(sums)]
    values, vectors = np.linalg.eigh(np.array(covariance))
    values, vectors = np.maximum(values[::-1], 0.0), vectors[:, ::-1]
    return values, vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), range(len(values))] < 0, -1.0, 1.0)


def whiten(vectors: DataFrame, components: int = 8, steps: int = 1024, origin: int = 100_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error`` for each vector and component.

    x is floor(``steps`` x entry) + ``origin``. ``whitened`` is a vector's
    distance from the mean along a component, in standard deviations;
    ``explained`` is the component's share of all variance; ``deviation`` is
    n^2 times the squared distance from the mean, exactly. ``identity_error``, measured on
    the result, is the largest distance between the whitened vectors' covariance and the identity.

    Null vectors, vectors with null or non-finite entries and vectors of an
    unusual length have no rows. A component without variance is whitened to 0.
    Repeated rows count each time. Nothing comes of an empty table.
    """
    whole = whole_vectors(vectors, id_col, vector_col, steps, origin)
    products = products_of_dimensions(whole)
    if products:
        *sums, n = products[-1]
        values, axes = principal_components(products)
        used = min(components, len(values))
        spread = np.where(values > 1e-12 * values.sum(), np.sqrt(values), np.inf)[:used]
        explained = [float(v / values.sum()) if values.sum() else 0.0 for v in values[:used]]
    else:
        sums, n, axes, used, spread, explained = [], 0, np.zeros((0, 0)), 0, np.zeros(0), []
    means = np.array([s / n for s in sums])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1)) if batch.num_rows else np.zeros((0, len(sums)), np.int64)
            centred = x - means
            furthest = float(np.abs(centred).max(initial=0.0)) + 1
            exact = np.int64 if n * max(furthest, float(x.max(initial=0)), 1.0) < 2**62 and len(sums) * (n * furthest) ** 2 < 2**62 else object
            off = x.astype(exact) * n - np.array(sums, exact)
            deviation = pa.array([Decimal(int(v)) for v in (off * off).sum(axis=1)], pa.decimal128(38, 0))
            white = (centred @ axes[:, :used]) / spread
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * used, white.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, lists], ["id", "deviation", "whitened"])

    id_type = whole.schema["id"].dataType.simpleString()
    white = materialize(whole.mapInArrow(rows, f"id {id_type}, deviation decimal(38,0), whitened array<double>"))
    pairs = [(i, j) for i in range(used) for j in range(i, used)]
    errors = [F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - float(i == j)) for i, j in pairs]
    error = white.select(F.greatest(*errors, F.lit(0.0))).first()[0] if pairs else None
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return white.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
