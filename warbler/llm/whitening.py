"""Whitening of embeddings from exact integer sums of products.

Components become integers on a fixed grid. Tasks cut these into bit planes, pack each plane of each
dimension over many rows into 64-bit words, and count the bits that two planes share. Weighted by
their powers of two, the counts are the exact sums of products of all pairs of dimensions, whatever
the order or number of tasks. The covariance is centred while still in integers, so no digits cancel
before its eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warbler.llm.tables import written
from warbler.sources.tables import read_table

COMPONENTS = 8
#: A component x lies on the grid at floor(GRID * x) + OFFSET.
GRID = 1024
OFFSET = 100_000
#: Numbers from this size on don't fit the grid.
LARGEST = float(1 << 40)
#: Rows whose bit planes are packed and compared at a time.
ROWS = 1 << 16
#: Eigenvalues below this share of the total variance are rounding errors.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors, their integer ``sums`` by dimension, eigenvectors as columns of
    ``axes`` by falling ``variances``, and the ``total`` variance of all dimensions."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float


def on_grid(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the ``embedding`` as integers, of every usable row.

    Rows are left out if their vector is null or empty, holds a null, non-finite or huge number
    (2^40 and more), or has another length than most vectors (of equally frequent lengths the
    greatest counts). Repeated rows all stay. Other columns are not read.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    x = F.transform(vector, lambda c: (F.floor(c * GRID) + OFFSET).cast("long"))
    rows = vectors.where(usable).select("vec_id", x.alias("x"))
    common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size("x") == (common["width"] if common else 0))


def bit_products(x: np.ndarray) -> np.ndarray:
    """The exact sums of products of all pairs of columns of ``x``, as Python integers."""
    n, width = x.shape
    low = x.min(axis=0)
    shifted = x - low
    n_bits = max(1, int(shifted.max()).bit_length())
    bits = (shifted[:, :, None] >> np.arange(n_bits)) & 1
    packed = np.packbits(bits.astype(bool).reshape(n, width * n_bits), axis=0)
    words = np.zeros((width * n_bits, -(-n // 64) * 8), np.uint8)
    words[:, : len(packed)] = packed.T
    planes = words.view(np.uint64)
    shared = np.zeros((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        shared[i, i:] = shared[i:, i] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
    shared = shared.reshape(width, n_bits, width, n_bits)
    products = np.zeros((width, width), object)
    for i in range(n_bits):
        for j in range(n_bits):
            products += shared[:, i, :, j].astype(object) << (i + j)
    sums, low = shifted.astype(object).sum(axis=0), low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products over one task, with a constant 1 as dimension 0: its products are the
    number of rows and the sums of the other dimensions."""
    total: np.ndarray | int = 0
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            x = _matrix(batch["x"].slice(first, ROWS))
            total = total + bit_products(np.column_stack((np.ones(len(x), np.int64), x)))
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        sums = pa.array([str(s) for s in total[i, j]])
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], ["i", "j", "product"])


def fit(rows: DataFrame) -> Whitening | None:
    """The whitening of the integer vectors ``x`` of ``rows``, or None without any.

    The driver gets one number for each pair of dimensions, however many rows there are.
    Dimensions without variance and dependent ones give no axis of their own.
    """
    parts = rows.select("x").mapInArrow(_add_up, "i int, j int, product string")
    found = parts.groupBy("i", "j").agg(F.sum(F.col("product").cast("decimal(38,0)")).alias("product")).collect()
    if not found:
        return None
    width = max(row["j"] for row in found) + 1
    products = np.zeros((width, width), object)
    for row in found:
        products[row["i"], row["j"]] = products[row["j"], row["i"]] = int(row["product"])
    n, sums = products[0, 0], products[0, 1:]
    covariance = ((n * products[1:, 1:] - np.outer(sums, sums)) / n**2).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    total = float(np.trace(covariance))
    real = np.flatnonzero(variances > LEAST_SHARE * total)[::-1]
    return Whitening(n, sums, axes[:, real], variances[real], total)


def whiten(rows: DataFrame, model: Whitening, components: int = COMPONENTS) -> DataFrame:
    """``vec_id``, ``deviation``, ``whitened`` of every row.

    ``whitened`` holds the first ``components`` coordinates, or as many as there are, each with mean 0
    and variance 1 over the fitted vectors. ``deviation`` is n^2 times the squared distance from
    their mean, exact.
    """
    scaled = model.axes[:, :components] / np.sqrt(model.variances[:components])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = model.n * _matrix(batch["x"]).astype(object) - model.sums
            deviations = [str(d) for d in (centred * centred).sum(axis=1)]
            whitened = (centred / model.n).astype(float) @ scaled
            arrays = [batch["vec_id"], pa.array(deviations), pa.array(list(whitened), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "deviation", "whitened"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    found = rows.select("vec_id", "x").mapInArrow(project, f"vec_id {kind}, deviation string, whitened array<double>")
    return found.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def identity_error(whitened: DataFrame, width: int) -> float:
    """The largest difference between the covariance of the column ``whitened`` and the identity."""
    at = [F.col("whitened")[i] for i in range(width)]
    means = whitened.agg(*[F.avg(c) for c in at]).first()
    centred: list[Column] = [c - mean for c, mean in zip(at, means)]
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    covariances = whitened.agg(*[F.avg(centred[i] * centred[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for (i, j), value in zip(pairs, covariances))


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector's first whitened coordinates, one row each, with the share of the variance
    that the component explains and how far the result is from perfectly white."""
    rows = written(on_grid(read_table(spark, data_dir, "embeddings")), "grid-vectors")
    model = fit(rows)
    width = min(COMPONENTS, len(model.variances)) if model else 0
    if not width:
        columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {columns}")
    whitened = written(whiten(rows, model), "whitened-vectors")
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variances[:width]])
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(identity_error(whitened, width)).alias("identity_error"),
    )
