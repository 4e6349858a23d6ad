"""Word classes by distributed exchange clustering (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

The objective is the likelihood of the corpus under a class bigram model. Bigram counts are sharded by vocabulary unit.
In each sweep, a shard starts from the current class bigram counts and reassigns its units to the class with the
largest likelihood gain. The moves of all shards are then merged and the class bigrams are recounted.

Besides its shard, a task holds the class of every unit, which is one byte each for up to 256 classes.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlake.llm.blocks import sum_over_batches
from waitlake.llm.documents import stored

# The unit that marks the start and end of every text. The class with the same ID is reserved for it.
BOUNDARY = 0

_TOKENS_PER_SHARD = 1 << 20
_UNITS_PER_STEP = 512
_TOKEN_SHARE_PER_STEP = 1 / 2048
_ENTRIES_PER_MERGE = 1 << 20
_SHARD_SCHEMA = "shard int, size long, entries binary"

# Parallel arrays of left units, right units and pair counts.
Bigrams = tuple[np.ndarray, np.ndarray, np.ndarray]
_BigramExtractor = Callable[[pa.RecordBatch], Iterable[Bigrams]]
# Sorted keys and their counts. Key layout, from high to low bits: unit, neighbour, 1 if the neighbour comes first.
_Entries = tuple[np.ndarray, np.ndarray]


def _read_bigram_counts(batch: pa.RecordBatch) -> Iterator[Bigrams]:
    yield tuple(
        batch[name].to_numpy().astype(np.int64) for name in ("left", "right", "count")
    )


def exchange_classes(
    df: DataFrame,
    n_units: int,
    n_classes: int,
    sweeps: int,
    n_tokens: int = 0,
    extract_bigrams: _BigramExtractor = _read_bigram_counts,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units and return their class assignments and the class bigram counts.

    ``extract_bigrams`` reads the bigrams from each batch of ``df``. By default it expects the columns ``left``,
    ``right`` and ``count``. ``n_tokens`` determines the number of shards.

    Shards do not see each other's moves, so each sweep processes only half of them. If the combined moves do not raise
    the likelihood, half of them are reverted at a time until they do or none remain. The result does not depend on how
    ``df`` is partitioned.
    """
    n_shards = 2 * (1 + n_tokens // (2 * _TOKENS_PER_SHARD))
    shards = _build_neighbour_shards(df, extract_bigrams, n_shards)
    classes = np.full(n_units, BOUNDARY, np.min_scalar_type(n_classes - 1))
    classes[1:] = np.resize(np.arange(1, n_classes, dtype=classes.dtype), n_units - 1)
    counts = _count_class_bigrams(shards, classes, n_classes)
    for sweep in range(sweeps):
        proposed = _run_exchange_sweep(
            shards.filter(F.col("half") == sweep % 2), n_shards, classes, counts
        )
        while (changed := proposed != classes).any():
            proposed_counts = _count_class_bigrams(shards, proposed, n_classes)
            if log_likelihood(proposed_counts) > log_likelihood(counts):
                classes, counts = proposed, proposed_counts
            else:
                reverted = np.flatnonzero(changed)[::2]
                proposed[reverted] = classes[reverted]
    return classes, counts


def log_likelihood(counts: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return (
        _x_log_x(counts).sum()
        - _x_log_x(counts.sum(axis=0)).sum()
        - _x_log_x(counts.sum(axis=1)).sum()
    )


def insertion_gains(
    counts: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the change in ``log_likelihood`` from inserting an unassigned unit into each class.

    ``next_counts`` and ``prev_counts`` count its successors and predecessors by class. ``self_loops`` is the number of
    times it follows itself.
    """
    terms = _x_log_x(counts)
    diag = counts.diagonal()
    sizes = counts.sum(axis=1) + prev_counts
    row_gains = (_x_log_x(counts + next_counts) - terms).sum(axis=1)
    column_gains = (_x_log_x(counts + prev_counts[:, None]) - terms).sum(axis=0)
    overlap = (
        _x_log_x(diag + next_counts + prev_counts + self_loops)
        - _x_log_x(diag + next_counts)
        - _x_log_x(diag + prev_counts)
        + _x_log_x(diag)
    )
    return (
        row_gains
        + column_gains
        + overlap
        - 2 * (_x_log_x(sizes + next_counts.sum() + self_loops) - _x_log_x(sizes))
    )


def move_gains(
    counts: np.ndarray,
    source: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the change in ``log_likelihood`` from moving a unit (row) from its ``source`` class to each class (column).

    Each move is scored independently. The result equals the differences of ``insertion_gains``, but is vectorized over
    units and computed only from the affected cells.
    """
    n_units = len(source)
    units = np.arange(n_units)
    vectors = np.vstack([counts.T, counts])
    sizes = counts.sum(axis=1)
    neighbours = np.hstack([next_counts, prev_counts])
    unit, vector_idx = np.nonzero(neighbours)
    deltas = neighbours[unit, vector_idx]
    source_next = next_counts[units, source]
    source_prev = prev_counts[units, source]
    totals = next_counts.sum(axis=1) + self_loops

    removal_gains = np.bincount(
        unit, _x_log_x_delta(vectors[vector_idx, source[unit]], -deltas), n_units
    ) - 2 * _x_log_x_delta(sizes[source], -totals)
    removal_gains += _overlap_correction(
        counts[source, source], -source_next, -source_prev, -self_loops
    )
    distinct, inverse = np.unique(totals, return_inverse=True)
    gains = (
        removal_gains[:, None] - 2 * _x_log_x_delta(sizes, distinct[:, None])[inverse]
    )

    # Rare units add the same few deltas to the same rows and columns, so compute each distinct term only once.
    distinct, inverse = np.unique(
        deltas.astype(np.int64) * len(vectors) + vector_idx, return_inverse=True
    )
    terms = _x_log_x_delta(
        vectors[distinct % len(vectors)], distinct[:, None] // len(vectors)
    )
    n_terms = np.bincount(unit, minlength=n_units)
    offsets = np.cumsum(n_terms) - n_terms
    for n in np.unique(n_terms):
        group = np.flatnonzero(n_terms == n)
        gains[group] += terms[inverse[offsets[group] + np.arange(n)[:, None]]].sum(
            axis=0
        )

    unit, target = np.nonzero(next_counts + prev_counts + self_loops[:, None])
    target_next = next_counts[unit, target]
    target_prev = prev_counts[unit, target]
    gains[unit, target] += (
        _overlap_correction(
            counts[target, target], target_next, target_prev, self_loops[unit]
        )
        + _overlap_correction(
            counts[source[unit], target], source_prev[unit], -target_next
        )
        + _overlap_correction(
            counts[target, source[unit]], source_next[unit], -target_prev
        )
    )
    gains[units, source] = 0
    return gains


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + delta) - _x_log_x(counts)


def _overlap_correction(
    counts: np.ndarray,
    delta_a: np.ndarray,
    delta_b: np.ndarray,
    self_loops: np.ndarray | int = 0,
) -> np.ndarray:
    """Return the correction to the separate gains of two deltas when both, and ``self_loops``, update the same cell."""
    return _x_log_x_delta(counts + delta_a, delta_b + self_loops) - _x_log_x_delta(
        counts, delta_b
    )


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, then the end of the last. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1, append=-1))


def _pack_shard(shard: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    """Serialize a ``_SHARD_SCHEMA`` row. Counts and delta-encoded keys are mostly zero bytes, so they compress well."""
    byte_planes = (
        np.concatenate([np.diff(keys, prepend=0), counts])
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    )
    entries = pa.compress(
        np.ascontiguousarray(byte_planes).ravel(), "zstd", asbytes=True
    )
    return {"shard": np.int32(shard), "size": len(keys), "entries": entries}


def _unpack_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, _Entries]]:
    for batch in batches:
        for shard, size, entries in zip(
            batch["shard"].to_pylist(), batch["size"].to_pylist(), batch["entries"]
        ):
            byte_planes = np.frombuffer(
                pa.decompress(entries.as_buffer(), 16 * size, "zstd", asbytes=True),
                np.uint8,
            )
            key_deltas, counts = (
                np.stack(byte_planes.reshape(8, -1), axis=1)
                .view(np.int64)
                .reshape(2, -1)
            )
            yield shard, (np.cumsum(key_deltas, out=key_deltas), counts)


def _sum_by_key(partials: list[_Entries]) -> _Entries:
    keys, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys)
    run_starts = _run_bounds(keys[order])[:-1]
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _build_neighbour_shards(
    df: DataFrame, extract_bigrams: _BigramExtractor, n_shards: int
) -> DataFrame:
    """Aggregate each unit's neighbour counts into one row per ``shard``, partitioning by ``unit % n_shards``."""

    def split_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right, counts in (
            bigrams for batch in batches for bigrams in extract_bigrams(batch)
        ):
            keys, counts = _sum_by_key(
                [
                    (left << 32 | right << 1, counts),
                    (right << 32 | left << 1 | 1, counts),
                ]
            )
            shards = ((keys >> 32) % n_shards).astype(np.min_scalar_type(n_shards))
            order = np.argsort(shards, kind="stable")
            runs = np.split(order, _run_bounds(shards[order])[1:-1])
            yield pa.RecordBatch.from_pylist(
                [_pack_shard(shards[run[0]], keys[run], counts[run]) for run in runs]
            )

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, partials in groupby(_unpack_shards(batches), lambda item: item[0]):
            buffer, n_unmerged = [], 0
            for _, partial in partials:
                buffer.append(partial)
                n_unmerged += len(partial[0])
                if n_unmerged > max(_ENTRIES_PER_MERGE, len(buffer[0][0])):
                    buffer, n_unmerged = [_sum_by_key(buffer)], 0
            yield pa.RecordBatch.from_pylist([_pack_shard(shard, *_sum_by_key(buffer))])

    partitioned = (
        df.mapInArrow(split_by_shard, _SHARD_SCHEMA)
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("shard")
    )
    return stored(
        partitioned.mapInArrow(merge_partials, _SHARD_SCHEMA).withColumn(
            "half", F.col("shard") % 2
        )
    )


def _fields(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return keys >> 32, keys >> 1 & (1 << 31) - 1, keys & 1


def _bincount_2d(
    rows: np.ndarray, columns: np.ndarray, counts: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return np.bincount(
        rows.astype(np.intp) * shape[1] + columns, counts, shape[0] * shape[1]
    ).reshape(shape)


def _count_class_bigrams(
    shards: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((n_classes, n_classes))
        for _, (keys, counts) in _unpack_shards([batch]):
            forward = np.flatnonzero(keys & 1 == 0)
            left, right, _ = _fields(keys[forward])
            total += _bincount_2d(
                classes[left], classes[right], counts[forward], total.shape
            )
        return total.ravel()

    return sum_over_batches(shards, count_batch, n_classes**2).reshape(
        n_classes, n_classes
    )


def _run_exchange_sweep(
    shards: DataFrame, n_shards: int, classes: np.ndarray, class_bigrams: np.ndarray
) -> np.ndarray:
    def reassign_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_classes = classes.copy()
        for shard, (keys, counts) in _unpack_shards(batches):
            local_bigrams = class_bigrams.copy()
            for start, end in pairwise(_step_bounds(keys, counts, local_bigrams.sum())):
                _move_units(
                    keys[start:end], counts[start:end], local_classes, local_bigrams
                )
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "classes": [local_classes[shard::n_shards].tobytes()],
                }
            )
            local_classes[shard::n_shards] = classes[shard::n_shards]

    proposed = classes.copy()
    for shard, shard_classes in shards.mapInArrow(
        reassign_units, "shard long, classes binary"
    ).collect():
        proposed[shard::n_shards] = np.frombuffer(shard_classes, classes.dtype)
    return proposed


def _step_bounds(keys: np.ndarray, counts: np.ndarray, n_tokens: float) -> np.ndarray:
    """Return offsets that split a shard into update steps: frequent units alone, rare ones in batches of hundreds."""
    bounds = _run_bounds(keys >> 32)
    # Every token is counted twice, once for each neighbour.
    cumulative_shares = np.add.reduceat(counts, bounds[:-1]).cumsum() / (2 * n_tokens)
    return bounds[
        _run_bounds(
            cumulative_shares // _TOKEN_SHARE_PER_STEP
            + np.arange(len(cumulative_shares)) // _UNITS_PER_STEP
        )
    ]


def _move_units(
    keys: np.ndarray, counts: np.ndarray, classes: np.ndarray, class_bigrams: np.ndarray
) -> None:
    """Assign each unit in ``keys`` to its best class, updating ``classes`` and ``class_bigrams`` in place."""
    unit, neighbour, is_prev = _fields(keys)
    bounds = _run_bounds(unit)
    n_classes = len(class_bigrams)
    units = unit[bounds[:-1]]
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    column = np.where(
        neighbour == unit,
        2 * n_classes + is_prev,
        is_prev * n_classes + classes[neighbour],
    )
    by_class = _bincount_2d(row, column, counts, (len(units), 2 * n_classes + 2))
    gains = move_gains(
        class_bigrams,
        classes[units],
        by_class[:, :n_classes],
        by_class[:, n_classes:-2],
        by_class[:, -1],
    )
    gains[:, BOUNDARY] = -np.inf
    should_move = (gains.max(axis=1) > 1e-6) & (units != BOUNDARY)

    affected = np.flatnonzero(should_move[row])
    unit = unit[affected]
    neighbour = neighbour[affected]
    is_prev = is_prev[affected] == 1
    left = np.where(is_prev, neighbour, unit)
    right = np.where(is_prev, unit, neighbour)
    old_left = classes[left]
    old_right = classes[right]
    classes[units[should_move]] = gains[should_move].argmax(axis=1)
    # A bigram whose units both moved is listed under each of them, so avoid counting it twice.
    counts = np.where(is_prev & (classes[left] != old_left), 0, counts[affected])
    class_bigrams += _bincount_2d(
        classes[left], classes[right], counts, class_bigrams.shape
    )
    class_bigrams -= _bincount_2d(old_left, old_right, counts, class_bigrams.shape)
