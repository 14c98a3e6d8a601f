"""Distributed exchange clustering for a class bigram model (Kneser and Ney, 1993).

Each unit is reassigned to the class that maximizes the likelihood of the training text. The
likelihood depends only on the class bigram counts, so a move is evaluated from those counts and
from the classes of the unit's predecessors and successors.

Units are partitioned into blocks, whose number grows with the corpus. A block's bigram counts stay
in its partition, and between sweeps the blocks exchange the class assignments of the units they
share a bigram with. Only the class bigram counts are collected to the driver. They are computed
once, then kept exact by incremental updates from the bigrams of the units that move.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.llm.batches import sizes_to_offsets, sizes_to_segment_ids
from tillhouse.llm.packing import (
    LARGE_ROW_PARQUET_OPTIONS,
    pack,
    iter_runs,
    sort_by_key,
    sum_by_key,
    unpack,
)
from tillhouse.operators.lineage import scratch_space, scratch_table

# The unit that separates texts. It has a dedicated class with the same id.
BOUNDARY = 0

PAIR_COUNTS_SCHEMA = "block long, pairs binary, uses binary"
_BLOCKS_SCHEMA = "block long, first long, sizes binary, neighbours binary, uses binary, wanted binary"
_MESSAGES_SCHEMA = "block long, sender long, classes binary"
_PROPOSALS_SCHEMA = f"{_MESSAGES_SCHEMA}, moved array<binary>"
_CELLS_SCHEMA = "cell long, uses double"
_MAX_EVAL_BATCH_SIZE = 512
_BLOCKS_PER_TASK = 4
# Per-class upper bound on the relative error of two float32 sums with two terms per class.
_ROUNDING_TOLERANCE = 2.0**-20


@dataclass(frozen=True)
class BlockLayout:
    """Round-robin partitioning of the unit ids below `units` into `blocks` blocks."""

    units: int
    blocks: int

    @property
    def depth(self) -> int:
        """The maximum number of units per block."""
        return -(-self.units // self.blocks)

    @property
    def places(self) -> int:
        return self.blocks * self.depth

    def units_of(self, block: int) -> np.ndarray:
        return np.arange(block, self.units, self.blocks)

    def count_pairs(
        self, firsts: np.ndarray, seconds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield `PAIR_COUNTS_SCHEMA` rows, counting each bigram in the blocks of both its units."""
        pairs = self._place(firsts) * self.places + self._place(seconds)
        pairs, uses = np.unique(pairs, return_counts=True)
        rows = list(self._rows(pairs, uses, side=0))
        firsts = pairs // self.places
        reversed_pairs = (pairs - firsts * self.places) * self.places + firsts
        rows += self._rows(*sort_by_key(reversed_pairs, uses), side=1)
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    def _place(self, units: np.ndarray) -> np.ndarray:
        ranks = units // self.blocks
        return (units - ranks * self.blocks).astype(np.int64) * self.depth + ranks

    def _rows(self, pairs: np.ndarray, uses: np.ndarray, side: int) -> Iterator[dict]:
        """Group sorted position pairs by block, as successors (side 0) or predecessors (side 1)."""
        for block, span in iter_runs(pairs // (self.depth * self.places)):
            keys = pairs[span] - block * self.depth * self.places
            keys += (keys // self.places + side) * self.places
            yield dict(
                block=block, pairs=pack(np.diff(keys, prepend=0)), uses=pack(uses[span])
            )


def exchange_classes(
    pairs: DataFrame, layout: BlockLayout, classes: int, max_sweeps: int = 20
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the units and return the `class` of each `unit` and the class bigram counts.

    `pairs` holds rows from `layout.count_pairs`. Classes are numbered from 1 to `classes`. The
    first units, which should be the most frequent, start in one class each, and all others start
    in the last class. Iteration stops when no unit moves, or after `max_sweeps` sweeps.
    """
    spark = pairs.sparkSession
    empty = lit(pack(np.arange(0)))
    empty_blocks = spark.range(layout.blocks, numPartitions=1).select(
        "id", empty, empty
    )
    grouped = pairs.union(empty_blocks).groupBy("block")
    blocks = grouped.applyInArrow(
        lambda rows: _aggregate_block(rows, layout), _BLOCKS_SCHEMA
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism, layout.blocks // _BLOCKS_PER_TASK
    )
    # Persist partitioned by block, so that a sweep shuffles only the bigrams of units that move.
    blocks = blocks.repartition(min(n_tasks, layout.blocks), "block").persist(
        StorageLevel.DISK_ONLY
    )
    try:
        with ExitStack() as cleanup:
            clustering = _Clustering(blocks, layout, classes, cleanup)
            for _ in range(max_sweeps):
                if not clustering.sweep():
                    break
            return scratch_table(clustering.unit_classes()), clustering.counts
    finally:
        blocks.unpersist()


class _MoveDelta(NamedTuple):
    """Class bigram counts `gained` and `lost` by one block's moves, assuming no other block moves.

    `sizes` is each moved unit's number of successors in blocks that may also move. `gaps`
    delta-encodes the successors' positions in the class assignments received from those blocks,
    wrapping around at the end. `second_classes` holds the successors' classes before any move.
    """

    gained: np.ndarray
    lost: np.ndarray
    old_classes: np.ndarray
    new_classes: np.ndarray
    sizes: np.ndarray
    gaps: np.ndarray
    second_classes: np.ndarray
    uses: np.ndarray


class _StoredMessages(NamedTuple):
    """Materialized message `rows`, the `senders` they are current for, and a `remove` callback."""

    rows: DataFrame
    senders: set[int]
    remove: Callable[[], None]


class _Proposal(NamedTuple):
    """The messages (`notices`) that a set of blocks would send, and the effect of their moves.

    `changes` holds the class bigram count deltas and `moves` the number of moves, both keyed by
    the subsets from `_candidate_block_subsets`.
    """

    notices: _StoredMessages
    changes: dict[range, np.ndarray]
    moves: dict[range, float]


class _Clustering:
    """Clustering state: class assignments stored as per-block messages, and class bigram counts."""

    def __init__(
        self, blocks: DataFrame, layout: BlockLayout, classes: int, cleanup: ExitStack
    ):
        def init_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                initial_classes = np.minimum(layout.units_of(row["block"]), classes)
                yield from _build_messages(row, initial_classes, layout).to_batches()

        self._blocks = blocks
        self._layout = layout
        self._size = classes + 1
        self._cleanup = cleanup
        self._all = range(layout.blocks)
        self._latest = [
            self._store(
                blocks.select("block", "wanted").mapInArrow(
                    init_messages, _MESSAGES_SCHEMA
                )
            )
        ]
        self._latest[0].senders.update(self._all)
        cells = self._over_blocks(
            self._all, partial(_Block.class_pairs, size=self._size), _CELLS_SCHEMA
        )
        self.counts = _sum_cells(cells, self._size**2).reshape(self._size, self._size)

    def sweep(
        self, movers: range | None = None, proposal: _Proposal | None = None
    ) -> bool:
        """Reassign the units of the `movers` blocks (default: all) and return whether any moved.

        Blocks do not see each other's moves. If the moves conflict, so that the likelihood does
        not improve, each half of the blocks is retried separately. The first half would propose
        the same moves again, so it reuses `proposal`.
        """
        movers = movers or self._all
        proposal = proposal or self._propose(movers)
        if _log_likelihood_gain(self.counts, proposal.changes[movers]) > 0:
            self.counts = self.counts + proposal.changes[movers]
            self._send(proposal.notices, movers)
            return True
        if len(movers) == 1 or not proposal.moves[movers]:
            return False
        return self.sweep(movers[::2], proposal) | self.sweep(movers[1::2])

    def unit_classes(self) -> DataFrame:
        return self._over_blocks(
            self._all, _Block.unit_classes, "unit long, class long"
        )

    def _propose(self, movers: range) -> _Proposal:
        size = self._size
        subsets = _candidate_block_subsets(movers)
        propose = partial(_Block.proposal, counts=self.counts, movers=movers)
        messages = self._store(self._over_blocks(movers, propose, _PROPOSALS_SCHEMA))
        grouped = messages.rows.filter(_in_blocks(movers)).groupBy("block")
        cells = grouped.applyInArrow(
            lambda rows: _compute_move_deltas(rows, subsets, size), _CELLS_SCHEMA
        )
        deltas = _sum_cells(cells, len(subsets) * (size**2 + 1)).reshape(
            len(subsets), -1
        )
        changes = deltas[:, :-1].reshape(-1, size, size)
        moves = deltas[:, -1]
        return _Proposal(
            messages, dict(zip(subsets, changes)), dict(zip(subsets, moves))
        )

    def _store(self, rows: DataFrame) -> _StoredMessages:
        stack = self._cleanup.enter_context(ExitStack())
        materialize = stack.enter_context(
            scratch_space(rows.sparkSession, **LARGE_ROW_PARQUET_OPTIONS)
        )
        return _StoredMessages(materialize(rows), set(), stack.close)

    def _send(self, messages: _StoredMessages, senders: range) -> None:
        """Replace the previous messages from `senders` and delete fully superseded tables."""
        for previous in self._latest:
            previous.senders.difference_update(senders)
            if not previous.senders:
                previous.remove()
        messages.senders.update(senders)
        self._latest = [table for table in (*self._latest, messages) if table.senders]

    def _over_blocks(self, numbers: range, func: Callable, schema: str) -> DataFrame:
        layout = self._layout
        latest = (
            table.rows.drop("moved").filter(
                f"sender IN ({', '.join(map(str, table.senders))})"
            )
            for table in self._latest
        )
        blocks, messages = (
            df.filter(_in_blocks(numbers)).groupBy("block")
            for df in (self._blocks, reduce(DataFrame.union, latest))
        )
        cogrouped = blocks.cogroup(messages)
        return cogrouped.applyInArrow(
            lambda rows, received: func(_Block(rows, received, layout)), schema
        )


class _Block:
    """One block's units, most frequent first, each with its successors and then its predecessors.

    `neighbours` holds indices into `class_of`, where the block's own units start at `first`.
    """

    def __init__(self, rows: pa.Table, messages: pa.Table, layout: BlockLayout):
        (self.row,), self.layout = rows.to_pylist(), layout
        self.number, self.first = self.row["block"], self.row["first"]
        self.neighbours, self.uses = unpack(self.row["neighbours"]), unpack(
            self.row["uses"]
        )
        self.sizes = unpack(self.row["sizes"]).astype(np.int64)
        self.offsets = sizes_to_offsets(self.sizes)
        messages = messages.sort_by("sender")
        received = [unpack(classes) for classes in messages["classes"].to_pylist()]
        self.senders = messages["sender"].to_pylist()
        self.told_sizes = list(map(len, received))
        self.class_of = np.concatenate(received)

    @property
    def own(self) -> np.ndarray:
        return self.class_of[self.first : self.first + len(self.sizes) // 2]

    def notices(self) -> pa.Table:
        return _build_messages(self.row, self.own, self.layout)

    def unit_classes(self) -> pa.Table:
        units = self.layout.units_of(self.number)
        return pa.table({"unit": units, "class": self.own.astype(np.int64)})

    def class_pairs(self, size: int) -> pa.Table:
        """Count class bigrams over the bigrams that start with one of this block's units."""
        # Predecessors are counted in an extra row, which is discarded.
        rows = np.column_stack([self.own, np.full(len(self.own), size)]).ravel()
        cells = np.repeat(rows * size, self.sizes)
        cells += self.class_of.take(self.neighbours)
        counts = np.bincount(cells, self.uses)[: size * size].astype(float)
        return pa.table({"cell": np.flatnonzero(counts), "uses": counts[counts > 0]})

    def proposal(self, counts: np.ndarray, movers: range) -> pa.Table:
        """Run a local sweep and return the resulting messages.

        The block's message to itself carries the `moved` payload for `_compute_move_deltas`.
        """
        old_classes = self.class_of.copy()
        new_counts = counts.copy()
        self.sweep(new_counts)
        moved = np.flatnonzero(self.class_of != old_classes)
        change = (new_counts - counts).astype(np.int64)
        segments = 2 * (moved - self.first)
        sizes = self.sizes[segments]
        starts = sizes_to_offsets(self.sizes[segments])
        idx = np.repeat(self.offsets[segments] - starts[:-1], sizes) + np.arange(
            starts[-1]
        )
        mover_mask = np.repeat(
            [sender in movers for sender in self.senders], self.told_sizes
        )
        mover_pairs = np.flatnonzero(mover_mask.take(self.neighbours.take(idx)))
        idx = idx.take(mover_pairs)
        successors = self.neighbours.take(idx)
        gaps = np.diff(mover_mask.cumsum().take(successors), prepend=1)
        gaps[gaps < 0] += np.count_nonzero(mover_mask)
        delta = _MoveDelta(
            gained=np.maximum(change, 0).ravel(),
            lost=np.maximum(-change, 0).ravel(),
            old_classes=old_classes[moved],
            new_classes=self.class_of[moved],
            sizes=np.diff(mover_pairs.searchsorted(starts)),
            gaps=gaps,
            second_classes=old_classes.take(successors),
            uses=self.uses.take(idx),
        )
        messages = self.notices()
        packed = [pack(field) for field in delta]
        payloads = [
            packed if block == self.number else None
            for block in messages["block"].to_pylist()
        ]
        return messages.append_column(
            "moved", pa.array(payloads, pa.list_(pa.binary()))
        )

    def sweep(self, counts: np.ndarray) -> None:
        """Assign each unit to its best class, updating `counts` in place.

        Frequent units are evaluated one at a time. Rarer ones affect the counts less, so they are
        evaluated in larger batches.
        """
        self.class_of = self.class_of.astype(np.min_scalar_type(len(counts)))
        start, n_units = 0, len(self.own)
        while start < n_units:
            end = min(start + 1 + start // 16, start + _MAX_EVAL_BATCH_SIZE, n_units)
            self._move(start, end, counts)
            start = end

    @cached_property
    def _inner(self) -> tuple[np.ndarray, np.ndarray]:
        """Each unit's self-loop count, and the other bigrams whose units may share a batch.

        The bigrams are stored as three rows: sorted first units, second units and counts.
        """
        last = self.first + len(self.own) - 1
        idx = np.flatnonzero(
            (self.neighbours >= self.first) & (self.neighbours <= last)
        )
        segments = sizes_to_segment_ids(np.diff(idx.searchsorted(self.offsets)))
        firsts = segments >> 1
        seconds = self.neighbours.take(idx).astype(np.int64) - self.first
        nearby = np.flatnonzero(
            (segments & 1 == 0) & (abs(firsts - seconds) < _MAX_EVAL_BATCH_SIZE)
        )
        firsts = firsts[nearby]
        seconds = seconds[nearby]
        uses = self.uses[idx[nearby]].astype(np.int64)
        self_loops = np.bincount(firsts, uses * (firsts == seconds), len(self.own))
        return self_loops, np.stack([firsts, seconds, uses]).compress(
            firsts != seconds, axis=1
        )

    def _around(self, start: int, end: int, size: int) -> np.ndarray:
        """Return successor counts by class, then predecessor counts, for each unit in a batch.

        Self-loops, where a unit follows itself, are counted only in the last column.
        """
        units = np.arange(end - start)
        span = slice(self.offsets[2 * start], self.offsets[2 * end])
        offsets = units[:, None] * (2 * size + 1) + (0, size)
        cells = offsets.repeat(self.sizes[2 * start : 2 * end])
        cells += self.class_of.take(self.neighbours[span])
        context = np.bincount(cells, self.uses[span], len(units) * (2 * size + 1))
        context = context.astype(float, copy=False)
        self_loops = self._inner[0][start:end]
        context[offsets + self.own[start:end, None]] -= self_loops[:, None]
        context[2 * size :: 2 * size + 1] = self_loops
        return context.reshape(len(units), -1)

    def _move(self, start: int, end: int, counts: np.ndarray) -> None:
        """Reassign a batch of units and update `counts`. Bisect the batch if its moves conflict."""
        size, current = len(counts), self.own[start:end]
        context = self._around(start, end, size)
        # Each class's bigram counts, aligned with the columns of `context`.
        class_counts = np.concatenate(
            [counts, counts.T, counts.diagonal()[:, None]], axis=1
        )
        candidates = _may_move(current, context, class_counts) & (
            np.arange(size)[:, None] != current
        )
        candidates[BOUNDARY] = candidates[:, current == BOUNDARY] = False
        (movable,) = candidates.any(axis=0).nonzero()
        if not len(movable):
            return
        best = current.copy()
        best[movable] = _best_classes(
            current[movable], context[movable], class_counts, candidates.T[movable]
        )
        (moved,) = (best != current).nonzero()
        if not len(moved):
            return

        one_hot, context = np.eye(size), context[moved]
        shift = one_hot[best[moved]] - one_hot[current[moved]]
        sums = shift.T @ context
        change = sums[:, :size] + sums[:, size:-1].T + one_hot * sums[:, -1]
        local_pairs = self._inner[1]
        firsts, seconds, uses = local_pairs[
            :, slice(*local_pairs[0].searchsorted((start, end)))
        ]
        rank = np.full(len(self.own), -1, np.int16)
        rank[start + moved] = np.arange(len(moved))
        firsts, seconds = rank[firsts], rank[seconds]
        (both_moved,) = (np.minimum(firsts, seconds) >= 0).nonzero()
        if len(both_moved):
            change += (shift[firsts[both_moved]].T * uses[both_moved]) @ shift[
                seconds[both_moved]
            ]
        if _log_likelihood_gain(counts, change) > 0:
            counts += change
            current[:] = best
        elif len(current) > 1:
            self._move(start, (start + end) // 2, counts)
            self._move((start + end) // 2, end, counts)


def _candidate_block_subsets(movers: range) -> list[range]:
    """Return `movers`, every second block of it, and so on until only the first block remains."""
    return (
        [movers]
        if len(movers) == 1
        else [movers, *_candidate_block_subsets(movers[::2])]
    )


def _in_blocks(blocks: range) -> Column:
    """Return a predicate for `block` being in `blocks`, ignoring the range's upper bound."""
    return col("block") % blocks.step == blocks.start


def _compute_move_deltas(rows: pa.Table, subsets: list[range], size: int) -> pa.Table:
    """Return one block's class bigram deltas and move count per subset, as `_CELLS_SCHEMA` rows.

    `rows` holds the `_PROPOSALS_SCHEMA` rows addressed to the block. A locally computed delta is
    wrong only for bigrams whose other unit moved in another block. The block that owns the first
    unit applies the correction.
    """
    (packed,), block = rows["moved"].drop_null().to_pylist(), rows["block"][0].as_py()
    moved, rows = _MoveDelta(*map(unpack, packed)), rows.drop_columns("moved").sort_by(
        "sender"
    )
    received = [unpack(classes) for classes in rows["classes"].to_pylist()]
    ends = np.cumsum([len(classes) for classes in received])
    seconds = moved.gaps.cumsum(dtype=np.int64)
    seconds -= seconds // ends[-1] * ends[-1]
    classes = np.concatenate(received).take(seconds)
    both_moved = np.flatnonzero(classes != moved.second_classes)
    senders = rows["sender"].to_numpy()[ends.searchsorted(seconds[both_moved], "right")]
    firsts = sizes_to_segment_ids(
        np.diff(both_moved.searchsorted(sizes_to_offsets(moved.sizes)))
    )
    deltas = np.zeros((len(subsets), size * size + 1))
    for subset, delta in zip(subsets, deltas):
        if block in subset:
            delta += np.append(
                moved.gained.astype(float) - moved.lost, len(moved.sizes)
            )
            mask = (senders != block) & (senders % subset.step == subset.start)
            both_moved = both_moved[mask]
            senders = senders[mask]
            firsts = firsts[mask]
            uses = moved.uses[both_moved]
            new = classes[both_moved]
            old = moved.second_classes[both_moved]
            for first_classes, sign in (
                (moved.new_classes, 1),
                (moved.old_classes, -1),
            ):
                row_offsets = (first_classes.astype(np.int64) * size)[firsts]
                delta += sign * np.bincount(row_offsets + new, uses, len(delta))
                delta -= sign * np.bincount(row_offsets + old, uses, len(delta))
    return pa.table({"cell": np.flatnonzero(deltas), "uses": deltas[deltas != 0]})


def _sum_cells(cells: DataFrame, length: int) -> np.ndarray:
    """Sum `uses` by `cell` and collect the totals into a dense array of the given length."""
    summed = cells.groupBy("cell").sum("uses").toArrow()
    totals = np.zeros(length)
    totals[summed[0].to_numpy()] = summed[1].to_numpy()
    return totals


def _may_move(home: np.ndarray, around: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Return a class-by-unit mask that is false where the class cannot be the unit's best.

    Adding d to a count n increases n log n by at least d (1 + log n), and by at most d * d / n
    more. These bounds need only two matrix products and prune most classes for most units.
    """
    size, units = len(lines), np.arange(len(home))
    cells = np.maximum(lines, 1, dtype=np.float32)
    around = around.astype(np.float32).T
    logs, weights = np.log(cells), 1 / cells
    log_totals = 2 * np.log(
        np.maximum(lines[:, :size].sum(axis=1), 1 / np.e), dtype=np.float32
    )
    logs[:, :size] -= log_totals[:, None]
    logs[:, -1] -= log_totals
    # A class's diagonal cell appears in three columns, which at most triples its slack.
    for diagonal in (slice(0, None, 2 * size + 2), slice(size, None, 2 * size + 2)):
        weights.flat[diagonal] *= 3
    weights[:, -1] *= 3
    linear = logs @ around
    slack = (weights * (1 + size * _ROUNDING_TOLERANCE)) @ np.square(around)
    unit_totals = around.sum(axis=0)
    current_lower_bound = linear[home, units] - slack[home, units]
    # For positive d, the excess is at most half the slack, and at most d log(1 + d) for any n.
    linear += np.minimum(slack / 2, unit_totals * np.log1p(unit_totals))
    return linear > current_lower_bound - unit_totals * (
        size * _ROUNDING_TOLERANCE * abs(logs).max()
    )


def _best_classes(
    home: np.ndarray, around: np.ndarray, lines: np.ndarray, options: np.ndarray
) -> np.ndarray:
    """Return the best class for each unit, assuming no other unit moves.

    The candidates are the unit's current class (`home`) and those in its row of `options`.
    """
    size, all_units = len(lines), np.arange(len(home))
    options[all_units, home] = True
    units, classes = options.nonzero()
    added = around[units]
    cells = lines[classes]
    current = home[units]
    unit_totals = (around[:, :size].sum(axis=1) + around[:, -1])[units]
    class_totals = lines[:, :size].sum(axis=1)[classes]
    is_current = classes == current
    row_offsets = np.arange(len(units)) * (2 * size + 1)
    flat_added = added.reshape(-1)
    flat_cells = cells.reshape(-1)
    diagonal = row_offsets + classes
    outgoing = flat_added[diagonal]
    incoming = flat_added[diagonal + size]
    # The diagonal cell receives the row, column and self-loop counts together.
    added[:, -1] += outgoing + incoming
    flat_added[diagonal] = flat_added[diagonal + size] = 0
    # Removing a unit changes only the row and column of its current class.
    cells[is_current] -= added[is_current]
    flat_cells[row_offsets + current] -= incoming
    flat_cells[row_offsets + current + size] -= outgoing

    (idx,), gains = (flat_added > 0).nonzero(), np.full(options.shape, -np.inf)
    bigram_gains = np.bincount(
        idx // (2 * size + 1),
        _nlogn_delta(flat_cells[idx], flat_added[idx]),
        len(units),
    )
    gains[options] = bigram_gains - 2 * _nlogn_delta(
        class_totals - is_current * unit_totals, unit_totals
    )
    current_gains = gains[all_units, home]
    improves = gains.max(axis=1) - current_gains > 1e-8 + 1e-9 * abs(current_gains)
    return np.where(improves, gains.argmax(axis=1), home)


def _aggregate_block(rows: pa.Table, layout: BlockLayout) -> pa.Table:
    """Aggregate a block's `PAIR_COUNTS_SCHEMA` rows into one `_BLOCKS_SCHEMA` row.

    `wanted` lists, for each block, the units of this block that it shares a bigram with.
    """
    block = rows["block"][0].as_py()
    pairs, uses = sum_by_key(
        np.concatenate(
            [unpack(gaps.as_py()).cumsum(dtype=np.int64) for gaps in rows["pairs"]]
        ),
        np.concatenate([unpack(uses.as_py()) for uses in rows["uses"]]),
    )
    segments = pairs // layout.places
    pairs -= segments * layout.places
    local_positions = block * layout.depth + np.arange(len(layout.units_of(block)))

    def union_with_local(positions: np.ndarray) -> np.ndarray:
        present = np.zeros(layout.places, bool)
        present[positions] = present[local_positions] = True
        return np.flatnonzero(present)

    inbound = union_with_local(pairs)
    outbound = union_with_local(pairs // layout.depth * layout.depth + segments // 2)
    ranks = np.empty(layout.places, np.min_scalar_type(len(inbound)))
    ranks[inbound] = np.arange(len(inbound))
    block_row = dict(
        block=block,
        first=int(inbound.searchsorted(block * layout.depth)),
        sizes=pack(np.bincount(segments, minlength=2 * len(local_positions))),
        neighbours=pack(ranks[pairs]),
        uses=pack(uses),
        wanted=pack(np.diff(outbound, prepend=0)),
    )
    return pa.Table.from_pylist([block_row])


def _build_messages(row: dict, own: np.ndarray, layout: BlockLayout) -> pa.Table:
    """Build one message per recipient block, with those of the sender's `own` classes it needs."""
    outbound = unpack(row["wanted"]).cumsum(dtype=np.int64)
    recipients = outbound // layout.depth
    classes = own.take(outbound - recipients * layout.depth)
    return pa.Table.from_pylist(
        [
            dict(block=block, sender=row["block"], classes=pack(classes[span]))
            for block, span in iter_runs(recipients)
        ]
    )


def _log_likelihood_gain(counts: np.ndarray, change: np.ndarray) -> float:
    """Return the log-likelihood gain from adding `change` to the class bigram counts."""
    return (
        _nlogn_delta(counts, change).sum()
        - 2 * _nlogn_delta(counts.sum(axis=1), change.sum(axis=1)).sum()
    )


def _nlogn_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    """Return the element-wise change in n log n from adding `delta` to `counts`."""
    updated = counts + delta
    return updated * np.log(np.maximum(updated, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )
