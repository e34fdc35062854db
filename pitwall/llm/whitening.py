"""Whitening of embeddings: centred, turned to their principal components, and scaled to variance 1.

Sums and the covariance are computed where the rows lie; only they (width x width numbers at most)
reach the driver, and only the projection goes back to the tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.eigen import leading_eigenpairs
from pitwall.llm.storage import documents, in_slices, stored

# A component with less than this share of the largest variance is rounding error and left out.
LEAST_VARIANCE = 1e-11
SCALE, OFFSET = 64, 1_000_000


@dataclass
class Whitening:
    """What is learned from ``count`` vectors. ``sums`` are exact for vectors of integers."""

    count: int
    sums: np.ndarray
    variances: np.ndarray   # of the components, falling
    components: np.ndarray  # one unit vector a row
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean; integers lose nothing before the division."""
        if vectors.dtype.kind == "i":
            return (self.count * vectors - self.sums) / self.count
        return vectors - self.sums / self.count

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.components / np.sqrt(self.variances)[:, None]).T


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix; integers stay integers."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.int64 if flat.dtype.kind == "i" else np.float64, copy=False).reshape(len(column), -1)


def summed(rows: DataFrame, vector: str, shape: tuple[int, ...], kind: type, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of what ``add`` makes of a slice of them: an array of ``shape``.

    Every task adds up its own rows first, so one array a task is shuffled, entry by entry.
    """
    def partial(batches):
        total = np.zeros(shape, kind)
        for batch in in_slices(batches, 4096):
            if batch.num_rows:
                total += add(matrix(batch.column(0)))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total.reshape(-1)[seen])], ["at", "n"])

    result = np.zeros(int(np.prod(shape)), kind)
    sums = rows.select(vector).mapInArrow(partial, f"at long, n {'long' if kind is np.int64 else 'double'}").groupBy("at").agg(F.sum("n").alias("n"))
    for row in sums.collect():
        result[row["at"]] = row["n"]
    return result.reshape(shape)


def covariance(rows: DataFrame, vector: str, width: int, count: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance (divisor ``count``) of vectors that ``centred`` moves to mean 0 before they are multiplied."""
    def products(vectors: np.ndarray) -> np.ndarray:
        moved = centred(vectors)
        return np.triu(moved.T @ moved)

    upper = summed(rows, vector, (width, width), np.float64, products) / count
    return upper + np.triu(upper, 1).T


def fit_whitening(rows: DataFrame, vector: str, most: int = 32) -> Whitening | None:
    """Learn the ``most`` leading components of all vectors, which must be equally long.

    There are fewer if the vectors are shorter or do not vary in more directions, none if all are
    equal. Without a row there is nothing to learn: None. ``rows`` is read three times.
    """
    size = rows.agg(F.count("*").alias("count"), F.max(F.size(vector)).alias("width")).first()
    if not size["count"]:
        return None
    whole = isinstance(rows.schema[vector].dataType.elementType, T.IntegralType)
    sums = summed(rows, vector, (size["width"],), np.int64 if whole else np.float64, lambda v: v.sum(axis=0))
    fit = Whitening(size["count"], sums, np.zeros(0), np.zeros((0, size["width"])), 0.0)
    spread = covariance(rows, vector, size["width"], fit.count, fit.centred)
    values, components = leading_eigenpairs(spread, most)
    varied = (values > LEAST_VARIANCE * values[:1]) & (values > 0)
    return Whitening(fit.count, sums, values[varied], components[varied], float(np.trace(spread)))


def add_whitened(rows: DataFrame, fit: Whitening, vector: str, out: str) -> DataFrame:
    """Add column ``out``: each vector's whitened components as an array. It replaces one of that name."""
    rows = rows.drop(out)
    place = rows.columns.index(vector)

    def project(batches):
        for batch in in_slices(batches, 4096):
            new = fit(matrix(batch.column(place))) if batch.num_rows else np.zeros((0, len(fit.variances)))
            starts = np.arange(len(new) + 1, dtype=np.int32) * new.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(starts), pa.array(new.reshape(-1)))],
                                             [*batch.schema.names, out])

    return rows.mapInArrow(project, T.StructType([*rows.schema.fields, T.StructField(out, T.ArrayType(T.DoubleType()))]))


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is whole: not null or empty, every entry finite, and as long as most are.

    Of two lengths with equally many rows the longer one stays.
    """
    v = F.col(vector)
    whole = rows.where(v.isNotNull() & (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    length = whole.groupBy(F.size(v).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(v) == length["length"]) if length else whole


def whitened_embeddings(spark: SparkSession, data_dir: str, most: int = 32) -> DataFrame:
    """The leading whitened components of every embedding, one row each, on a grid of 1/64.

    Entries become integers, so counts, sums and each vector's squared deviation are exact;
    a deviation beyond 64 bits is null. Embeddings that are not whole or reach 2^24 are left out:
    products of larger ones with the row count could leave 64 bits. Repeated rows count each time.
    """
    name = "embedding"
    rows = usable_vectors(documents(spark, data_dir, "embeddings").select("vec_id", name), name)
    rows = rows.where(F.forall(name, lambda x: F.abs(x) < 2**24))
    whole = stored(rows.select("vec_id", F.transform(name, lambda x: (F.floor(x.cast("double") * SCALE) + OFFSET).cast("long")).alias("x")), "whole-embeddings")
    fit = fit_whitening(whole, "x", most)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None or not len(fit.variances):
        return spark.createDataFrame([], columns)
    # The whitened vectors are centred already, so this measures what the fit made of every row.
    left = covariance(whole, "x", len(fit.variances), fit.count, fit) - np.eye(len(fit.variances))
    n = F.lit(fit.count).cast("long")
    off = F.zip_with("x", F.lit([int(s) for s in fit.sums]).cast("array<long>"), lambda x, s: n * x - s)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.lit([float(v / fit.total_variance) for v in fit.variances])
    # Taken before the rows multiply, so once a vector.
    measured = whole.withColumn("deviation", deviation)
    return add_whitened(measured, fit, "x", "whitened").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(float(np.abs(left).max())).alias("identity_error"))
