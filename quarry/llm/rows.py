"""Working on a document table's whole rows: keeping chosen ones, adding columns computed from their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.llm.text import utf8


def keep_rows(documents: DataFrame, id_column: str, key: Column, stays: DataFrame) -> DataFrame:
    """The documents whose id and ``key`` (an expression over their text) are in
    ``stays`` (``doc_id, key``, no row twice), with all their columns.

    Where several rows share both, one stays. The rows travel as a struct, so
    their column names can't clash with those of the join; the final row number
    uses the join's own partitioning and order.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), key.alias("k"))
    chosen = stays.select(F.col("doc_id").alias("stay_id"), F.col("key").alias("stay_k"))
    joined = rows.join(chosen, F.col("id").eqNullSafe(F.col("stay_id")) & (F.col("k") == F.col("stay_k")))
    first = F.row_number().over(Window.partitionBy("id", "k").orderBy(F.lit(1)))
    return joined.withColumn("n", first).filter("n = 1").select("row.*")


def sample_by_hash(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All rows if there are at most ``most``, else about as many: those whose ``key`` has a hash below a limit.

    A uniform choice that does not depend on partitioning and needs no sorting.
    """
    share = most / max(rows.count(), 1)
    return rows if share >= 1 else rows.filter(F.xxhash64(key) < int((2 * share - 1) * 2**63))


def map_texts(documents: DataFrame, text: Column, function: Callable[..., Sequence], fields: str,
              keep: Sequence[str] = ("*",), beside: Column | None = None,
              at_once: int = 500) -> DataFrame:
    """Adds columns that Python computes from whole texts, without a shuffle.

    ``function`` gets at most ``at_once`` texts at a time as UTF-8 bytes (NULL: empty),
    with their values of ``beside`` if that is given, and returns one sequence of values for each of ``fields`` (a DDL list).
    The result has the kept columns in a struct named ``row``, where their
    names can't clash with those of the fields.
    """
    rows = documents.select(F.struct(*keep).alias("row"), utf8(text).alias("text"),
                            *([] if beside is None else [beside.alias("beside")]))
    schema = StructType([rows.schema["row"], *StructType.fromDDL(fields)])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                values = function(*(c.to_pylist() for c in part.columns[1:]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(v, f.type) for v, f in zip(values, list(arrow)[1:], strict=True))],
                    names=arrow.names)

    return rows.mapInArrow(apply, schema)
