"""Near-duplicate vectors by cosine, from int8 tile products with exact error bounds.

Equal vectors form one class. Classes are dealt into blocks, and every pair of blocks is compared as
one tile of bounded size, so no pair is missed. Vectors are rounded to eight bits once, and only
these bytes go to the tiles. Each vector carries the length of its rounding error, which bounds the
error of every product. Vectors with a pair near the threshold follow in full, to the tiles of such
pairs alone, where those pairs are computed again in double precision. A tile returns sums of
links and one tree for each connected group, never the pairs.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from warbler.llm.graph import connected_components
from warbler.llm.tables import written
from warbler.sources.tables import read_table

THRESHOLD = 0.95
#: Vectors of a block, about.
CELL_VECTORS = 4096
#: Rows of a tile that are multiplied at a time.
ROWS = 256


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for every row of ``vectors``.

    Rows are linked if the cosine of their ``embedding`` is at least ``threshold``. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest ``vec_id`` reached.
    Vectors that are null, empty, zero or hold a null or non-finite number link with nothing, and
    vectors of different lengths never link. A row without ``vec_id`` can link but names no
    component. Other columns are not read.
    """
    component = F.col("embedding")
    valid = F.coalesce(
        ~F.exists(component, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)) & F.exists(component, lambda x: x != 0),
        F.lit(False),
    )
    hashes = [F.lpad(F.hex(F.xxhash64(F.lit(i), component)), 16, "0") for i in range(2)]
    keyed = written(
        vectors.select("vec_id", component, F.when(valid, F.unhex(F.concat(*hashes))).alias("key")), "vectors"
    )
    classes = keyed.where("key is not null").groupBy("key").agg(F.first("embedding").alias("embedding"), F.count("*").alias("n"))
    classes = written(classes.select("*", F.size("embedding").alias("width"), _rounded("embedding").alias("rounded")), "vector-classes")
    found = written(_compare(classes, threshold), "vector-links")
    components = connected_components(found.select(F.col("root").alias("a"), F.col("key").alias("b")))
    linked = (
        classes.select("key", "n")
        .join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .join(components.withColumnRenamed("node", "key"), "key", "left")
        .select(
            "key",
            (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "key").alias("component"),
        )
    )
    placed = keyed.select("vec_id", "key").join(written(linked, "linked-classes"), "key", "left")
    smallest = written(placed.groupBy("component").agg(F.min("vec_id").alias("first")).where("component is not null"), "first-vectors")
    named = placed.join(smallest, "component", "left")
    component_id = F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("first"))
    return named.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _compare(classes: DataFrame, threshold: float) -> DataFrame:
    """``key``, ``links``, ``root``: partial numbers of links, and a member of the same component."""
    rows = classes.select("key", "n", "width", "rounded.*")
    blocks = classes.groupBy("width").agg(F.ceil(F.count("*") / CELL_VECTORS).cast("int").alias("blocks"))
    dealt = rows.join(F.broadcast(blocks), "width").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    # Each pair of blocks is a tile; a block goes to every tile that it is part of.
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "width", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "block", "key", "n", "whole", "step", "error",
    )

    def by_bytes(tile: pd.DataFrame) -> pd.DataFrame:
        one, other, alone = _sides(tile)
        sure, open_ = rounded_links(_stored(one), _stored(other), threshold)
        return _tile_result(one, other, alone, sure, open_)

    def by_full_vectors(tile: pd.DataFrame) -> pd.DataFrame:
        one, other, alone = _sides(tile)
        _, open_ = rounded_links(_stored(one), _stored(other), threshold)
        return _tile_result(one, other, alone, _exact_links(one, other, open_, threshold), np.zeros_like(open_))

    tile = ["width", "i", "j"]
    kind = "width int, i int, j int, block int, key binary, n long, links long, root binary, open boolean"
    found = written(tiles.groupBy(*tile).applyInPandas(by_bytes, kind), "byte-links")
    # Full vectors go only to the tiles where their rounded form left a pair open.
    open_rows = found.where("open").select(*tile, "block", "key", "n").join(classes.select("key", "embedding", "rounded.*"), "key")
    settled = open_rows.groupBy(*tile).applyInPandas(by_full_vectors, kind)
    return found.union(settled).where("links > 0").select("key", "links", "root")


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, without overflow or underflow on the way."""
    scaled = vectors.astype(float)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Rounded(NamedTuple):
    """Vectors in steps of 1/127 of their largest number, the step, and the length of the error."""

    whole: np.ndarray
    step: np.ndarray
    error: np.ndarray


def round_to_bytes(unit: np.ndarray) -> Rounded:
    step = np.abs(unit).max(axis=1, keepdims=True, initial=0) / 127
    whole = np.rint(unit / step)
    return Rounded(whole.astype(np.int8), step[:, 0], np.linalg.norm(unit - whole * step, axis=1))


_ROUNDED = StructType(
    [StructField("whole", BinaryType()), StructField("step", DoubleType()), StructField("error", DoubleType())]
)


@F.pandas_udf(_ROUNDED)
def _rounded(vectors: pd.Series) -> pd.DataFrame:
    """Each vector's direction as one signed byte for each number."""
    parts = [pd.DataFrame({"whole": [], "step": [], "error": []})]
    for _, same in vectors.groupby(vectors.map(len)):
        whole, step, error = round_to_bytes(_unit(np.stack(same)))
        parts.append(pd.DataFrame({"whole": [row.tobytes() for row in whole], "step": step, "error": error}, index=same.index))
    return pd.concat(parts[1:] or parts).reindex(vectors.index)


def _stored(side: pd.DataFrame) -> Rounded:
    whole = np.frombuffer(b"".join(side["whole"]), np.int8).reshape(len(side), -1) if len(side) else np.zeros((0, 1), np.int8)
    return Rounded(whole, side["step"].to_numpy(float), side["error"].to_numpy(float))


def _sides(tile: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, bool]:
    """The two blocks of a tile, and whether they are the same one."""
    first = tile["block"] == tile["i"].iloc[0]
    alone = bool(tile["i"].iloc[0] == tile["j"].iloc[0])
    return tile[first], tile if alone else tile[~first], alone


def rounded_links(a: Rounded, b: Rounded, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``a`` and each of ``b``: whether their cosine is surely at least ``threshold``,
    and whether the errors of rounding leave that open."""
    sure, open_ = np.zeros((2, len(a.whole), len(b.whole)), bool)
    if not sure.size:
        return sure, open_
    # Sums of up to 1,000 products of two bytes are whole numbers that float32 holds exactly.
    exact = np.float32 if a.whole.shape[1] <= 1000 else np.float64
    a_whole, b_whole = a.whole.astype(exact), b.whole.astype(exact)
    # No product of a row can reach the threshold if its largest, with the largest error, does not.
    largest_error = a.error + b.error.max() * (1 + a.error) + 1e-5
    for start in range(0, len(a_whole), ROWS):
        product = a_whole[start : start + ROWS] @ b_whole.T
        largest = (product * b.step.astype(exact)).max(axis=1) * a.step[start : start + ROWS]
        near = np.flatnonzero(largest + largest_error[start : start + ROWS] >= threshold)
        rows = near + start
        product = product[near] * a.step[rows, None] * b.step
        error = a.error[rows, None] + b.error + a.error[rows, None] * b.error + 1e-9
        sure[rows] = product - error >= threshold
        open_[rows] = ~sure[rows] & (product + error >= threshold)
    return sure, open_


def _exact_links(one: pd.DataFrame, other: pd.DataFrame, pairs: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the marked pairs of vectors have a cosine of at least ``threshold``."""
    links = np.zeros_like(pairs)
    if not pairs.any():
        return links
    a, b = (_unit(np.stack(side["embedding"])) for side in (one, other))
    row, column = np.nonzero(pairs)
    for i in range(0, len(row), 100_000):
        r, c = row[i : i + 100_000], column[i : i + 100_000]
        links[r, c] = np.einsum("ij,ij->i", a[r], b[c]) >= threshold
    return links


def _tile_result(one: pd.DataFrame, other: pd.DataFrame, alone: bool, links: np.ndarray, open_: np.ndarray) -> pd.DataFrame:
    """A row for each vector with links or open pairs in this tile."""
    if alone:
        np.fill_diagonal(links, False)
        np.fill_diagonal(open_, False)
    sides = [one.assign(links=links @ other["n"].to_numpy(np.int64), open=open_.any(axis=1))]
    if not alone:
        sides.append(other.assign(links=one["n"].to_numpy(np.int64) @ links, open=open_.any(axis=0)))
    keys = [one["key"].to_numpy(), other["key"].to_numpy()]
    root: dict[bytes, bytes] = {}
    left = links.any(axis=1)
    if alone:
        np.fill_diagonal(links, True)
    while left.any():
        start = int(np.argmax(left))
        rows, columns = np.zeros(len(one), bool), links[start]
        while (grown := links[:, columns].any(axis=1)).sum() > rows.sum():
            rows, columns = grown, links[grown].any(axis=0)
        left &= ~rows
        for key in (*keys[0][rows], *keys[1][columns]):
            root[key] = keys[0][start]
    found = pd.concat(sides)
    found = found[(found["links"] > 0) | found["open"]]
    return found.assign(root=[root.get(key) for key in found["key"]])[
        ["width", "i", "j", "block", "key", "n", "links", "root", "open"]
    ]


def vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all rows of ``embeddings`` at a cosine of 0.95."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
