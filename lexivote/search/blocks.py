"""Exact top-k search that scores blocks of probes against shards of targets.

Joining entries on ``pos`` would produce a row for every probe, target and shared word, and nearly
all vectors share the common words. Instead, Spark partitions the vectors into *tiles* of bounded
size. A task indexes a tile's targets and returns only ``k`` rows per probe, which a single window
then merges. Tiles are assigned by key hash, so frequent words, categories or texts cause no skew,
and losing an executor only recomputes its own tiles.

When probes and targets differ, the tiles form a rectangular grid. In a self-join the grid is
triangular: each pair of blocks is scored once and the scores are used in both directions. When
matches are restricted to a group, each group gets its own grid, sized for that group.

A vector is replicated to each of its tiles, so use :mod:`lexivote.search.sweeps` for large grids.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from lexivote.functions.sparse import (
    MIN_ENTRIES_PER_ROW,
    SparseRows,
    rebatch_by_entries,
)
from lexivote.operators.vectors import VECTOR_COLUMNS, non_vector_columns
from lexivote.plans.lineage import share
from lexivote.search.kernel import Matches, ProbeBlock
from lexivote.search.spec import SearchSpec

# An entry takes 12 bytes. A task holds one block in memory and streams one shard against it.
BLOCK_ENTRIES = 4_000_000
SHARD_ENTRIES = 32_000_000
# With more tiles than this, each task processes several tiles sequentially.
MAX_TASKS = 1_000_000
# Columns holding the number of probe blocks and target shards in a group's grid.
GRID_COLUMNS = ("_blocks", "_shards")
# Below this much work (entries times rows on the other side), scheduling overhead dominates a tile.
_MIN_TILE_WORK = 300_000_000
# No group has this many blocks, so every group can start its off-diagonal tile IDs here.
_GROUP_DIAGONAL_TILES = 2**30
# Approximate shuffle size of one candidate, measured in vector entries.
_ENTRIES_PER_CANDIDATE = 8


def count_vectors_and_entries(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their total number of entries."""
    n_rows, n_entries = vectors.agg(F.count("*"), F.sum(F.size("positions"))).first()
    return n_rows, n_entries or 0


def candidate_schema(
    probes: DataFrame, targets: DataFrame, search: SearchSpec
) -> StructType:
    """Build the candidate schema: the probe key, the target's non-vector columns and ``score``."""
    target_fields = [
        targets.schema[name]
        for name in non_vector_columns(targets.drop(search.probe_key))
    ]
    score = StructField("score", DoubleType())
    return StructType(
        [probes.schema[search.probe_key], *target_fields, score]
    ).toNullable()


def _matches_to_batch(
    probes: pa.RecordBatch,
    targets: pa.RecordBatch,
    matches: Matches,
    search: SearchSpec,
) -> pa.RecordBatch:
    probe_idx, target_idx, scores = matches
    key = search.probe_key
    target_columns = [
        name for name in targets.column_names if name not in (key, *VECTOR_COLUMNS)
    ]
    candidates = (
        targets.select(target_columns)
        .take(target_idx)
        .add_column(0, key, probes[key].take(probe_idx))
    )
    return candidates.append_column("score", pa.array(scores))


def _build_probe_block(probes: pa.RecordBatch, search: SearchSpec) -> ProbeBlock:
    k = search.k + search.skip_self
    return ProbeBlock(SparseRows.of(probes), k, search.decimals, search.positive_only)


def _merge_top_k(
    batches: list[pa.RecordBatch], search: SearchSpec, k: int
) -> pa.RecordBatch:
    """Keep the top ``k`` rows per probe index, using the ordering of :meth:`SearchSpec.best`."""
    if len(batches) == 1:
        return batches[0]
    candidates = pa.concat_batches(batches)
    rounded_scores = np.rint(candidates["score"].to_numpy() * 10.0**search.decimals)
    probe_idx = candidates[search.probe_key]
    sort_keys = pa.table(
        [probe_idx, -rounded_scores, candidates[search.target_key]], ["a", "b", "c"]
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    ).to_numpy()
    sorted_idx = probe_idx.to_numpy()[order]
    return candidates.take(
        order[np.arange(len(order)) - np.searchsorted(sorted_idx, sorted_idx) < k]
    )


def top_k_candidates(
    probes: pa.RecordBatch,
    target_batches: Iterable[tuple[pa.RecordBatch, np.ndarray | None]],
    search: SearchSpec,
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's top-k targets across all ``target_batches``.

    Each batch is paired with the probe row indices to score it against, or ``None`` for all probes.
    """
    probe_block = _build_probe_block(probes, search)
    candidates = []
    n_unmerged = 0
    # Buffered candidates reference their probe by row index, since keys may be long.
    key = search.probe_key
    probe_indices = pa.record_batch({key: probe_block.rows})
    for batch, probe_rows in target_batches:
        batch = batch.sort_by(search.target_key)
        matches = probe_block.best(SparseRows.of(batch), probe_rows)
        candidates.append(_matches_to_batch(probe_indices, batch, matches, search))
        n_unmerged += len(candidates[-1])
        if n_unmerged > 2 * probe_block.k * len(probes):
            candidates = [_merge_top_k(candidates, search, probe_block.k)]
            n_unmerged = 0
    if candidates:
        candidates = _merge_top_k(candidates, search, probe_block.k)
        yield candidates.set_column(0, key, probes[key].take(candidates[key]))


def _candidates(
    block: list[pa.RecordBatch],
    targets: Iterable[pa.RecordBatch],
    search: SearchSpec,
    both_ways: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's top-k targets and, if ``both_ways``, each target's top-k probes."""
    if not any(map(len, block)):
        return
    probes = pa.concat_batches(block)
    targets = rebatch_by_entries(targets)
    if not both_ways:
        yield from top_k_candidates(probes, zip(targets, repeat(None)), search)
        return
    probes = probes.sort_by(search.target_key)
    probe_block = _build_probe_block(probes, search)
    probes = probes.drop_columns(list(VECTOR_COLUMNS))
    for batch in targets:
        batch = batch.sort_by(search.target_key)
        forward, backward = probe_block.best_both_ways(SparseRows.of(batch))
        yield _matches_to_batch(batch, probes, backward, search)
        yield _matches_to_batch(probes, batch, forward, search)


def broadcast_matches(
    probes: DataFrame, targets: DataFrame, search: SearchSpec
) -> DataFrame:
    """Broadcast the probes and scan the targets once. The caller must check the probes' size."""
    block = probes.select(search.probe_key, *VECTOR_COLUMNS).toArrow()
    broadcast_probes = share(probes.sparkSession, block)
    candidates = targets.mapInArrow(
        lambda batches: _candidates(
            broadcast_probes.value.to_batches(), batches, search
        ),
        candidate_schema(probes, targets, search),
    )
    return search.best(candidates)


def local_matches(
    probes: DataFrame, targets: DataFrame, search: SearchSpec
) -> DataFrame:
    """Broadcast the targets and scan the probes once. The caller must bound the targets' size."""
    broadcast_targets = share(probes.sparkSession, targets.toArrow().combine_chunks())

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_entries(batches):
            yield from _candidates(
                [batch], broadcast_targets.value.to_batches(), search
            )

    probe_vectors = probes.select(search.probe_key, *VECTOR_COLUMNS)
    schema = candidate_schema(probes, targets, search)
    return search.best(probe_vectors.mapInArrow(search_batches, schema))


def _count_parts(size: tuple[int, int], entries_per_part: int) -> int:
    n_rows, n_entries = size
    return max(
        1, math.ceil(max(n_entries, MIN_ENTRIES_PER_ROW * n_rows) / entries_per_part)
    )


def fits_in_one_block(size: tuple[int, int]) -> bool:
    """Return whether the given vector and entry counts fit in a single block."""
    return _count_parts(size, BLOCK_ENTRIES) == 1


def plan_grid(
    probe_size: tuple[int, int], target_size: tuple[int, int], cores: int
) -> tuple[int, int]:
    """Choose probe block and target shard counts so that tiles fit in memory and use all cores."""
    (n_probes, probe_entries), (n_targets, target_entries) = probe_size, target_size
    # A block may be serialized as a single value, so leave room for the serialized copy too.
    n_blocks = _count_parts(probe_size, BLOCK_ENTRIES // 2)
    n_shards = _count_parts(target_size, SHARD_ENTRIES)
    work = probe_entries * n_targets + target_entries * n_probes
    while n_blocks * n_shards < min(cores, work // _MIN_TILE_WORK):
        # Each extra shard returns k more rows per probe, so keep shards larger than blocks.
        if 2 * probe_entries / n_blocks >= target_entries / n_shards:
            n_blocks *= 2
        else:
            n_shards *= 2
    if n_blocks * n_shards > cores:
        # Use more, smaller blocks to fill the last wave of tasks.
        n_blocks = math.ceil(n_blocks * n_shards / cores) * cores // n_shards
    return n_blocks, n_shards


def plan_waves(
    probe_size: tuple[int, int], target_size: tuple[int, int], k: int, cores: int
) -> int:
    """Choose how many probe waves to run so that candidates don't outgrow the targets or matches.

    Each wave reshuffles the targets, so it gets at least one full block per core.
    """
    desired_waves = math.ceil(
        probe_size[0] * k * _ENTRIES_PER_CANDIDATE / SHARD_ENTRIES
    )
    n_blocks, n_shards = plan_grid(probe_size, target_size, cores=1)
    return max(1, min(desired_waves, n_shards, n_blocks // cores))


def plan_triangle(size: tuple[int, int], cores: int) -> int:
    """Choose a block count whose tiles fit in memory and, given enough work, fill two task waves."""
    n_rows, n_entries = size
    desired_tiles = min(2 * cores, 2 * n_rows * n_entries // _MIN_TILE_WORK)
    return max(
        _count_parts(size, BLOCK_ENTRIES), (math.isqrt(8 * desired_tiles + 1) - 1) // 2
    )


def _slot(tile: Column, is_target: Column) -> Column:
    """Build the sort key that orders a task's rows by tile, with probes before targets."""
    return (2 * tile + is_target.cast("bigint")).alias("_slot")


def _explode_range(count: Column | int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(count - 1).cast("bigint")))


def hash_bucket(key: str, n_buckets: Column | int) -> Column:
    """Return the zero-based hash bucket of the ``key`` column."""
    return pmod(xxhash64(key), lit(n_buckets))


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int | str, Iterator[pa.RecordBatch]]]:
    """Group sorted batches by the value of ``column``. Groups must be consumed in order."""

    def split_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch[column]).run_ends.to_pylist()
            yield from (batch[start:stop] for start, stop in pairwise([0, *run_ends]))

    for value, runs in groupby(split_runs(), lambda run: run[column][0].as_py()):
        yield value, (run.drop_columns(column) for run in runs)


def _search_tiles(
    batches: Iterator[pa.RecordBatch], search: SearchSpec, n_diagonal: int
) -> Iterator[pa.RecordBatch]:
    """Search a task's tiles. Tiles with IDs below ``n_diagonal`` score a block against itself."""
    block, block_tile = [], None
    for slot, slot_batches in group_sorted_batches(batches, "_slot"):
        tile, is_target = divmod(slot, 2)
        if not is_target:
            block, block_tile = list(slot_batches), tile
        if tile < n_diagonal:
            yield from _candidates(block, block, search)
        elif is_target and tile == block_tile:
            yield from _candidates(
                block, slot_batches, search, both_ways=n_diagonal > 0
            )


def _run_tiles(
    tiled: DataFrame,
    n_tiles: int,
    schema: StructType,
    search: SearchSpec,
    n_diagonal: int = 0,
) -> DataFrame:
    n_tasks = min(n_tiles, MAX_TASKS)
    partition_id = (shiftright("_slot", 1) % n_tasks).cast("int")
    partitioned = tiled.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        "_slot"
    )
    candidates = partitioned.mapInArrow(
        lambda batches: _search_tiles(batches, search, n_diagonal), schema
    )
    return search.best(candidates)


def _replicate_to_tiles(
    probes: DataFrame,
    targets: DataFrame,
    search: SearchSpec,
    grid: Iterable[Column | int],
    *kept: str,
) -> DataFrame:
    """Replicate each probe and target to all of its tiles.

    Probes retain only their key, their vector and the ``kept`` columns.
    """
    n_blocks, n_shards = grid
    block = hash_bucket(search.probe_key, n_blocks)
    shard = hash_bucket(search.target_key, n_shards)
    other = col("_other")
    tiled_probes = probes.withColumn("_other", _explode_range(n_shards)).select(
        _slot(block * n_shards + other, lit(False)),
        search.probe_key,
        *VECTOR_COLUMNS,
        *kept,
    )
    tiled_targets = targets.withColumn("_other", _explode_range(n_blocks)).select(
        _slot(other * n_shards + shard, lit(True)), *targets.columns
    )
    return tiled_probes.unionByName(tiled_targets, allowMissingColumns=True)


def tiled_matches(
    probes: DataFrame, targets: DataFrame, search: SearchSpec, grid: tuple[int, int]
) -> DataFrame:
    """Search using a tiled sparse matrix product, for when neither side fits in one task.

    ``grid`` is the number of probe blocks and target shards, normally from :func:`plan_grid`.
    """
    schema = candidate_schema(probes, targets, search)
    return _run_tiles(
        _replicate_to_tiles(probes, targets, search, grid),
        math.prod(grid),
        schema,
        search,
    )


def _triangle_tile_id(own: Column, other: Column, n_diagonal: Column | int) -> Column:
    """Return the tile ID for a pair of blocks. Off-diagonal IDs start at ``n_diagonal``."""
    low = least(own, other)
    high = greatest(own, other)
    return when(low == high, low).otherwise(
        n_diagonal + shiftright(high * (high - 1), 1) + low
    )


def triangle_matches(
    vectors: DataFrame, search: SearchSpec, n_blocks: int
) -> DataFrame:
    """Search a table against itself, with half the computation of a rectangular grid.

    Every row must have both key columns of ``search`` and is replicated to ``n_blocks`` tiles.
    ``n_blocks`` normally comes from :func:`plan_triangle`.
    """
    own = hash_bucket(search.target_key, n_blocks)
    other = col("_other")
    tile = _triangle_tile_id(own, other, n_blocks)
    replicated = vectors.withColumn("_other", _explode_range(n_blocks))
    tiled = replicated.select(_slot(tile, own > other), *vectors.columns)
    schema = candidate_schema(vectors, vectors, search)
    return _run_tiles(
        tiled, math.comb(n_blocks + 1, 2), schema, search, n_diagonal=n_blocks
    )


def load() -> Column:
    """Return a vector's entry count for block sizing, with a minimum of ``MIN_ENTRIES_PER_ROW``."""
    return greatest(F.size("positions"), lit(MIN_ENTRIES_PER_ROW))


def block_count_for_load(total_load: Column) -> Column:
    """Return the block count that keeps a group's tiles in memory, given its total :func:`load`."""
    return ceil(total_load / BLOCK_ENTRIES)


def plan_tasks(shuffle_load: float, cores: int) -> int:
    """Choose a task count of about one per full tile, given the total :func:`load` of all tiles."""
    return min(max(math.ceil(shuffle_load / (2 * BLOCK_ENTRIES)), cores), MAX_TASKS)


def _run_grouped_tiles(
    partitioned: DataFrame,
    group_col: str,
    schema: StructType,
    search: SearchSpec,
    n_diagonal: int = 0,
) -> DataFrame:
    def search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group_batches in group_sorted_batches(batches, group_col):
            yield from _search_tiles(group_batches, search, n_diagonal)

    return search.best(
        partitioned.sortWithinPartitions(group_col, "_slot").mapInArrow(
            search_groups, schema
        )
    )


def grouped_tiled_matches(
    probes: DataFrame,
    targets: DataFrame,
    search: SearchSpec,
    group_col: str,
    n_tasks: int,
) -> DataFrame:
    """Run :func:`tiled_matches` within each group. All rows need their group's ``GRID_COLUMNS``.

    A target belongs to one group. A probe may appear in several and gets its top matches overall.
    """
    tiled = _replicate_to_tiles(
        probes, targets, search, map(col, GRID_COLUMNS), group_col
    )
    partition_id = (
        (hash_bucket(group_col, n_tasks) + shiftright("_slot", 1)) % n_tasks
    ).cast("int")
    partitioned = tiled.drop(*GRID_COLUMNS).repartitionById(n_tasks, partition_id)
    schema = candidate_schema(probes, targets.drop(group_col, *GRID_COLUMNS), search)
    return _run_grouped_tiles(partitioned, group_col, schema, search)


def grouped_triangle_matches(
    vectors: DataFrame,
    search: SearchSpec,
    group_col: str,
    n_blocks_col: str,
    n_tasks: int,
) -> DataFrame:
    """Run :func:`triangle_matches` within each group, with the block count in ``n_blocks_col``.

    A probe key must not occur in two groups. A large group's tiles go to consecutive tasks, while
    many small groups share a task, which still holds only one tile in memory at a time.
    """
    n_blocks = col(n_blocks_col)
    own = pmod(xxhash64(search.target_key), n_blocks)
    other = col("_other")
    replicated = vectors.withColumn(
        "_other", explode(sequence(lit(0).cast("bigint"), n_blocks - 1))
    )
    partition_id = (
        (hash_bucket(group_col, n_tasks) + _triangle_tile_id(own, other, n_blocks))
        % n_tasks
    ).cast("int")
    slot = _slot(_triangle_tile_id(own, other, _GROUP_DIAGONAL_TILES), own > other)
    payload = vectors.drop(group_col, n_blocks_col)
    partitioned = replicated.repartitionById(n_tasks, partition_id).select(
        group_col, slot, *payload.columns
    )
    schema = candidate_schema(payload, payload, search)
    return _run_grouped_tiles(
        partitioned, group_col, schema, search, _GROUP_DIAGONAL_TILES
    )
