"""The two DataFrame layouts for sparse vectors.

*Entries* have one ``(key, pos, weight)`` row per word of a text, for joins and aggregations.
*Vectors* have one ``(key, positions, weights)`` row per text, positions ascending, for storage
and search. Vector length is bounded by the dictionary size, so collecting one is always safe.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count_if,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    unwrap_udt,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from lexivote.functions import arrays
from lexivote.functions.sparse import SparseRows, steps

VECTOR_COLUMNS = ("positions", "weights")
# Score pairs in chunks of this many entries, since a mean vector may span the whole dictionary.
_ENTRIES_PER_CHUNK = 1 << 17


def non_vector_columns(vectors: DataFrame) -> list[str]:
    """Return the names of all columns other than the vector columns."""
    return [name for name in vectors.columns if name not in VECTOR_COLUMNS]


def fingerprint() -> Column:
    """Return a 128-bit hash of the vector columns, for identifying equal vectors."""
    return concat_ws(
        "-", *(F.hex(xxhash64(lit(salt), *VECTOR_COLUMNS)) for salt in (1, 2))
    )


def pack_vectors(entries: DataFrame, key: str, weight: str = "weight") -> DataFrame:
    """Aggregate entries into one vector per key. Entries must be unique by key and ``pos``."""
    entry = struct("pos", col(weight).cast("double").alias("weight"))
    grouped = entries.groupBy(key).agg(sort_array(collect_list(entry)).alias("entries"))
    return grouped.select(
        key,
        col("entries.pos").alias("positions"),
        col("entries.weight").alias("weights"),
    )


def explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode vectors into entries, keeping all other columns."""
    other_cols = non_vector_columns(vectors)
    exploded = vectors.select(
        *other_cols, "weights", posexplode("positions").alias("_index", "pos")
    )
    return exploded.select(
        *other_cols, "pos", get("weights", col("_index")).alias("weight")
    )


def from_ml(df: DataFrame, column: str) -> DataFrame:
    """Convert a column of sparse Spark ML vectors to array columns, dropping empty vectors."""
    other_cols = [name for name in df.columns if name != column]
    # A DataFrame filter would be pushed down and evaluate the column a second time.
    non_empty = F.filter(
        array(unwrap_udt(column)), lambda vector: size(vector["indices"]) > 0
    )
    flattened = df.select(
        *other_cols, inline(non_empty).alias("_type", "_size", *VECTOR_COLUMNS)
    )
    return flattened.drop("_type", "_size")


def to_ml(vectors: DataFrame, column: str, num_features: int) -> DataFrame:
    """Convert array columns to sparse Spark ML vectors via JSON, the only way to stay in the JVM."""
    fields = struct(
        lit(0).alias("type"),
        lit(num_features).alias("size"),
        col("positions").alias("indices"),
        col("weights").alias("values"),
    )
    schema = StructType().add(column, VectorUDT())
    parsed = from_json(to_json(struct(fields.alias(column))), schema)
    return vectors.select(*non_vector_columns(vectors), parsed[column].alias(column))


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize vectors so that dot products are cosine similarities. Zero vectors are kept."""
    return vectors.withColumn("weights", arrays.l2_normalize("weights"))


def directions(vectors: DataFrame) -> DataFrame:
    """L2-normalize vectors and drop zero vectors, whose direction is undefined."""
    return normalize_vectors(vectors.where(arrays.is_nonzero("weights")))


def score_pairs(pairs: DataFrame, left: str, right: str, output_col: str) -> DataFrame:
    """Replace two ``struct<positions, weights>`` columns with their dot product, ``output_col``.

    Spark's map functions can express this, but build two hash maps for every row.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sides = [
                pa.RecordBatch.from_struct_array(batch[side]) for side in (left, right)
            ]
            lengths = sum(
                pc.list_value_length(side["positions"]).to_numpy() for side in sides
            )
            for chunk in steps(lengths, _ENTRIES_PER_CHUNK):
                a, b = (SparseRows.of(side[chunk]) for side in sides)
                passthrough = batch[chunk].drop_columns([left, right])
                yield passthrough.append_column(output_col, pa.array(a.paired_dots(b)))

    schema = StructType(
        [*pairs.drop(left, right).schema, StructField(output_col, DoubleType())]
    )
    return pairs.mapInArrow(score_batches, schema.toNullable())


def dense_checksums(dense: DataFrame, key: str = "doc_id") -> DataFrame:
    """Compute checksums for each dense array that detect missing or misplaced entries."""
    value, index = col("value"), col("index")
    with_width = dense.select(key, size("vector").alias("width"), "vector")
    elements = with_width.select(
        key, "width", posexplode("vector").alias("index", "value")
    )
    # Always keep the first element so that all-zero arrays still produce a row.
    return (
        elements.where((value != 0) | (index == 0))
        .groupBy(key, "width")
        .agg(
            count_if(value != 0).cast("int").alias("n_nonzero"),
            F.sum(value).alias("weight_sum"),
            F.sum(value * (index + 1)).alias("index_sum"),
        )
    )
