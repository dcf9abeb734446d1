"""Clustering vectors around centroids, reading mostly a small approximation of them (a VA-file).

Every dimension is cut into 16 cells at its quantiles, and a vector's cells take
four bits a dimension. For one centroid, a lookup table gives the smallest and the
largest squared distance of each cell, and the sums over a vector's cells bound its
distance. One centroid is the nearest for certain when its upper bound is below the
others' lower ones; only where such intervals overlap is the full vector fetched and
measured.

A centroid moves to the mean of its vectors. From the second round on, only vectors
that change their cluster change the sums, so those that surely stay are not fetched
either. Vectors lie in a table bucketed by row number, where fetching some of them
shuffles their numbers, not the vectors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_folder
from quarry.sources.tables import read_table

CELLS = 16


def whole_numbers(vector: Column, dimensions: int, scale: int) -> Column:
    """The vector's components times ``scale``, rounded down; NULL unless it has all dimensions, each a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when((F.size(vector) == dimensions) & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of arrays of equal length as a table."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The squared distance of each vector to each centroid."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


@dataclass(frozen=True)
class Cells:
    """The smallest and the largest value of each cell, by dimension. Cells without values have the smallest above the largest."""

    low: np.ndarray
    high: np.ndarray

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's cells, those of two dimensions in a byte."""
        cells = np.stack([np.searchsorted(low[1:], x, "right") for low, x in zip(self.low, vectors.T)], axis=1).astype(np.uint8)
        cells = np.pad(cells, ((0, 0), (0, cells.shape[1] % 2)))
        return cells[:, ::2] << 4 | cells[:, 1::2]

    def tables(self, centroids: np.ndarray) -> np.ndarray:
        """The bounds of the squared distance (smallest, largest) by byte of the cells, its value and centroid."""
        below, above = self.low[..., None] - centroids.T[:, None], centroids.T[:, None] - self.high[..., None]
        bounds = np.stack([np.maximum(np.maximum(below, above), 0), np.maximum(np.abs(below), np.abs(above))]) ** 2
        bounds = np.pad(bounds, ((0, 0), (0, bounds.shape[1] % 2), (0, 0), (0, 0)))
        pairs = bounds[:, ::2, :, None] + bounds[:, 1::2, None]
        return pairs.reshape(2, pairs.shape[1], CELLS * CELLS, -1)


def possible(cells: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Which centroids may be the nearest of each vector, as far as its cells tell."""
    low, high = (sum(table[i][cells[:, i]] for i in range(cells.shape[1])) for table in tables)
    return low <= high.min(axis=1, keepdims=True)


def nearest(vectors: np.ndarray, near: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid among the possible ones, the first of equals, and its distance."""
    best, least = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(near[:, k])
        far = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        closer = far < least[rows]
        best[rows[closer]], least[rows[closer]] = k, far[closer]
    return best, least


def cut_dimensions(vectors: DataFrame, dimensions: int) -> Cells:
    """Cells with about as many vectors each, by quantiles of each dimension over all ``vectors`` (``vector``)."""
    inner, of = [i / CELLS for i in range(1, CELLS)], [F.col("vector")[d] for d in range(dimensions)]
    found = vectors.agg(*[F.array(F.min(x), F.max(x)).alias(f"e{d}") for d, x in enumerate(of)],
                        *[F.percentile_approx(x, inner, 1_000).alias(f"q{d}") for d, x in enumerate(of)]).first()
    ends, marks = np.array(found[:dimensions], np.int64), np.array(found[dimensions:], np.int64)
    return Cells(np.column_stack([ends[:, 0], marks]), np.column_stack([marks - 1, ends[:, 1]]))


def first_centroids(vectors: DataFrame, count: int) -> np.ndarray:
    """The ``count`` vectors whose ids have the smallest hashes."""
    draw = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    return np.array([r.vector for r in vectors.orderBy(draw, "vector").limit(count).collect()], np.int64)


def add_changes(vectors: DataFrame, old: np.ndarray | None, new: np.ndarray) -> np.ndarray:
    """By how much each centroid's sum of vectors, and their number in a last column, change
    when ``vectors`` go from the nearest of the old centroids, if there are any, to the nearest of the new ones."""
    clusters, width = new.shape

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, width + 1), np.int64)
        for batch in batches:
            rows = matrix(batch.column(0), width)
            counted = np.column_stack([rows, np.ones(len(rows), np.int64)])
            for sign, centroids in ((1, new), (-1, old)):
                if centroids is not None:
                    np.add.at(total, distances(rows, centroids).argmin(axis=1), sign * counted)
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], names=["i", "n"])

    sums = vectors.select("vector").mapInArrow(change, "i bigint, n bigint").groupBy("i").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(clusters * (width + 1), np.int64)
    for i, n in sums:
        total[i] = n
    return total.reshape(clusters, width + 1)


def may_change(table: DataFrame, cells: Cells, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """The numbers of the rows whose cells leave open whether they stay in their cluster."""
    before, after = cells.tables(old), cells.tables(new)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            was, will = possible(packed, before), possible(packed, after)
            stays = (was.sum(axis=1) == 1) & (will.sum(axis=1) == 1) & (was == will).all(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(~stays))], names=["number"])

    return table.select("number", "cells").mapInArrow(choose, "number bigint")


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", dimensions: int = 64,
                    clusters: int = 16, rounds: int = 3, scale: int = 64) -> tuple[DataFrame, np.ndarray]:
    """``id, cluster, distance`` of every vector, and the centroids.

    Components are multiplied by ``scale`` and rounded down, and all further
    arithmetic is on whole numbers; a component must stay below 2^27 then.
    Vectors that are NULL, of another length or have a component that is NULL or
    not finite are left out. The first centroids are the vectors whose ids have
    the smallest hashes; with fewer vectors there are fewer centroids, and an
    empty table gives an empty result. Each round assigns all vectors, equally
    near centroids losing to the first, and moves the centroids to their vectors'
    means, rounded down; a centroid without vectors stays. ``distance`` is
    squared. Repeated rows and NULL ids are rows like any other.
    """
    spark, folder = vectors.sparkSession, work_folder(vectors.sparkSession, "vectors")
    vectors.select(F.col(id_column).alias("id"), whole_numbers(F.col(vector_column), dimensions, scale).alias("vector")) \
        .filter("vector IS NOT NULL").withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/whole")
    whole = spark.read.parquet(f"{folder}/whole")
    centroids = first_centroids(whole, clusters)
    if not len(centroids):
        return whole.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    cells = cut_dimensions(whole, dimensions)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = cells.of(matrix(batch.column("vector"), dimensions))
            yield batch.append_column("cells", pa.array([row.tobytes() for row in packed], pa.binary()))

    name = f"vectors_{uuid.uuid4().hex[:12]}"
    kind = dict(whole.dtypes)["id"]
    whole.mapInArrow(approximate, f"id {kind}, vector array<bigint>, number bigint, cells binary") \
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "number") \
        .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "number").sortBy("number") \
        .option("path", f"{folder}/table").saveAsTable(name)
    table = spark.table(name)

    old, sums = None, np.zeros((len(centroids), dimensions + 1), np.int64)
    for _ in range(rounds):
        moved = table if old is None else table.join(may_change(table, cells, old, centroids), "number", "left_semi")
        sums += add_changes(moved, old, centroids)
        members = sums[:, -1:]
        old, centroids = centroids, np.where(members > 0, sums[:, :-1] // np.maximum(members, 1), centroids)

    bounds = cells.tables(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            best, far = nearest(matrix(batch.column("vector"), dimensions), possible(packed, bounds), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(best, pa.int32()), pa.array(far)],
                                             names=["id", "cluster", "distance"])

    return table.select("id", "vector", "cells").mapInArrow(assign, f"id {kind}, cluster int, distance bigint"), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of ``embeddings``, with the clusters' inertia and a digest of their centroids."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    found.write.parquet(path := f"{work_folder(spark, 'vector-clusters')}/rows")
    found = spark.read.parquet(path)
    # One row for each cluster, so these are small enough for every task.
    own = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digests = spark.createDataFrame([(k, ",".join(map(str, c))) for k, c in enumerate(centroids.tolist())], "cluster int, centroid string") \
        .select("cluster", F.sha2(F.col("centroid").cast("binary"), 256).alias("centroid_sha256"))
    inertia = own.select(F.sum("cluster_inertia")).scalar()
    return found.join(F.broadcast(own), "cluster").join(F.broadcast(digests), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", inertia.alias("inertia"), "centroid_sha256")
