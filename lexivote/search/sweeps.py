"""Block nested loop join that pairs blocks with shards without replicating either table.

Each table is shuffled once. Spark's Cartesian product of the two sets of partitions then creates a
task per block and shard, which keeps the block in memory and streams the shard. Reads and compute
grow with the product of the table sizes, but each table is written only once.

Every shard returns candidates for every probe, so the candidates also grow with the product. A
multi-shard search therefore processes its probes in passes, each releasing its shuffle files.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lexivote.functions.sparse import rebatch_by_entries
from lexivote.operators.vectors import VECTOR_COLUMNS
from lexivote.plans.lineage import store
from lexivote.search import blocks
from lexivote.search.blocks import (
    top_k_candidates,
    candidate_schema,
    hash_bucket,
    group_sorted_batches,
)
from lexivote.search.spec import SearchSpec

Batches = Iterator[pa.RecordBatch]


def _serialize_batches(batches: list[pa.RecordBatch]) -> pa.Array:
    """Serialize batches to one binary value, so the cross join pairs batches rather than rows."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema) as writer:
        writer.write_batch(pa.concat_batches(batches))
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def _deserialize_batch(value: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(value.as_buffer()).read_next_batch()


def _serialize_by_partition(batches: Batches) -> Batches:
    for batch in rebatch_by_entries(batches):
        for partition_id, slices in group_sorted_batches(
            [batch.sort_by("_part")], "_part"
        ):
            id_array = pa.array([partition_id], pa.int32())
            yield pa.record_batch(
                {"part": id_array, "parcel": _serialize_batches(list(slices))}
            )


def _pack_and_repartition(
    vectors: DataFrame, partition_id: Column, n_partitions: int
) -> DataFrame:
    packed = vectors.withColumn("_part", partition_id).mapInArrow(
        _serialize_by_partition, "part int, parcel binary"
    )
    return packed.repartitionById(n_partitions, "part")


def partition_into_blocks(
    vectors: DataFrame, n_blocks: int, *key_columns: str
) -> DataFrame:
    """Hash-partition vectors by ``key_columns`` into blocks, each the only row of its partition.

    Vectors are serialized before the shuffle, so reading a block needs no second Python worker.
    """
    packed = _pack_and_repartition(
        vectors, pmod(xxhash64(*key_columns), lit(n_blocks)), n_blocks
    )
    return (
        packed.groupBy("part").agg(collect_list("parcel").alias("block")).drop("part")
    )


def _iter_block_and_batches(batches: Batches) -> Batches:
    """Yield a task's block, then its shard's batches. Input batches are not kept once consumed."""
    for i, batch in enumerate(filter(len, batches)):
        if i == 0:
            yield pa.concat_batches(
                list(map(_deserialize_batch, batch["block"][0].values))
            )
        yield from map(_deserialize_batch, batch["parcel"])


def block_nested_loop_join(
    build_side: DataFrame,
    stream_side: DataFrame,
    shard_key: str,
    n_shards: int,
    join_fn: Callable[[pa.RecordBatch, Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``join_fn`` to every pair of a ``build_side`` block and a ``stream_side`` shard.

    ``build_side`` comes from :func:`partition_into_blocks`, and each block must fit in memory.
    """

    def join_partition(batches: Batches) -> Batches:
        deserialized = _iter_block_and_batches(batches)
        if block := next(deserialized, None):
            yield from join_fn(block, deserialized)

    shards = _pack_and_repartition(
        stream_side, hash_bucket(shard_key, n_shards), n_shards
    )
    joined = shards.hint("shuffle_replicate_nl").crossJoin(build_side)
    # All rows of a task have the same block, so send it to Python with the first row only.
    block = when(monotonically_increasing_id() % 2**33 == 0, col("block")).alias(
        "block"
    )
    return joined.select(block, "parcel").mapInArrow(join_partition, schema)


def nested_loop_matches(
    probes: DataFrame, targets: DataFrame, search: SearchSpec, grid: tuple[int, int]
) -> DataFrame:
    """Return the same rows as :func:`~lexivote.search.blocks.tiled_matches`, for any grid size."""

    def search_shard(block: pa.RecordBatch, shard: Batches) -> Batches:
        return top_k_candidates(
            block, zip(rebatch_by_entries(shard), repeat(None)), search
        )

    n_blocks, n_shards = grid
    probe_blocks = partition_into_blocks(
        probes.select(search.probe_key, *VECTOR_COLUMNS), n_blocks, search.probe_key
    )
    schema = candidate_schema(probes, targets, search)
    return search.best(
        block_nested_loop_join(
            probe_blocks, targets, search.target_key, n_shards, search_shard, schema
        )
    )


def multi_pass_matches(
    probes: DataFrame,
    targets: DataFrame,
    search: SearchSpec,
    probe_size: tuple[int, int],
    target_size: tuple[int, int],
) -> DataFrame:
    """Run :func:`nested_loop_matches` in passes for linear disk use. Each reads both tables."""
    cores = probes.sparkSession.sparkContext.defaultParallelism
    n_passes = blocks.plan_waves(probe_size, target_size, search.k, cores)
    pass_size = tuple(math.ceil(count / n_passes) for count in probe_size)
    grid = blocks.plan_grid(pass_size, target_size, cores)
    if n_passes == 1:
        return nested_loop_matches(probes, targets, search, grid)
    # Blocks use a different hash function, so each pass spreads its probes across all of them.
    pass_id = pmod(F.hash(search.probe_key), lit(n_passes))
    probe_subsets = (probes.where(pass_id == i) for i in range(n_passes))
    pass_matches = (
        store(nested_loop_matches(subset, targets, search, grid))
        for subset in probe_subsets
    )
    return reduce(DataFrame.union, pass_matches)


def exhaustive_matches(
    probes: DataFrame,
    targets: DataFrame,
    search: SearchSpec,
    probe_size: tuple[int, int],
) -> DataFrame:
    """Search all targets, replicating them to each probe block only if they fit in one block."""
    target_size = blocks.count_vectors_and_entries(targets)
    if not blocks.fits_in_one_block(target_size):
        return multi_pass_matches(probes, targets, search, probe_size, target_size)
    cores = probes.sparkSession.sparkContext.defaultParallelism
    grid = blocks.plan_grid(probe_size, target_size, cores)
    return blocks.tiled_matches(probes, targets, search, grid)
