"""Bin-pack pieces into few sequences by local search on the sum of squared bin fills.

Every piece starts in its own bin. Each move transfers tokens from an underfull bin to a fuller one,
either by relocating a piece or by a one-for-one or two-for-one swap. This always increases the sum
of squared fills, so fuller bins grow until the least-filled ones are empty.

Bins are hash-partitioned into groups (*lanes*) that are searched in parallel. After each round,
full bins are finalized and underfull bins are reshuffled into fewer lanes, so that bins from
different lanes are also compared. The search uses only each piece's ID and length; the full rows
are joined back once, at the end.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_right, insort
from collections.abc import Sequence
from functools import reduce
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lulltrack.functions.shipping import register_pickle_by_value
from lulltrack.llm.documents import join_results, unique_column_name
from lulltrack.llm.steps import materialize

register_pickle_by_value(__name__)

SEQUENCE_TOKENS = 4_096
PIECES_PER_LANE = 8_192
MAX_SHUFFLE_ROUNDS = 8

# Up to two pieces from the same bin, identified by their indices within a lane.
_Bundle = tuple[int, ...]


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_lane: int = PIECES_PER_LANE,
    max_deals: int = MAX_SHUFFLE_ROUNDS,
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous, zero-based ``offset`` to rows with a ``length``.

    No sequence exceeds ``capacity``; a longer piece raises ``ValueError``. The search stops when
    the sequence count reaches its lower bound, when all underfull bins were searched in one lane,
    when a round empties no bin, or after ``max_deals`` rounds. The packing is complete in all cases.

    Duplicate rows are packed separately. A null or negative length is treated as 0, and such pieces
    get null in both columns. Existing columns with these names are overwritten, and all others pass
    through. Ties between equal pieces are broken by input order, so the packing depends on it.
    """
    id_col = unique_column_name(pieces, "_number")
    pieces = materialize(
        pieces.withColumn(id_col, F.monotonically_increasing_id()), "pieces"
    )
    underfull = pieces.filter(F.col("length") > 0).select(
        F.col(id_col).alias("item"),
        F.col("length").cast("bigint"),
        F.col(id_col).alias("bin"),
    )
    num_pieces, max_length = underfull.agg(F.count("*"), F.max("length")).first()
    if (max_length or 0) > capacity:
        raise ValueError(f"a piece of {max_length} tokens does not fit in {capacity}")

    full_bin_dfs, num_underfull = [], num_pieces
    for round_idx in range(max(1, max_deals)):
        num_lanes = max(1, math.ceil(num_pieces / pieces_per_lane))
        packed = materialize(
            _run_search_round(underfull, capacity, num_lanes, round_idx), "bins"
        )
        has_room = F.col("fill") < capacity
        is_first = F.col("offset") == 0
        full_bin_dfs.append(packed.filter(~has_room))
        underfull = packed.filter(has_room)
        bins_before = num_underfull
        if num_lanes == 1:
            break
        bins_after, num_underfull, num_pieces, num_tokens = packed.agg(
            F.count_if(is_first),
            F.count_if(is_first & has_room),
            F.count_if(has_room),
            F.sum(F.when(has_room, F.col("length")).otherwise(0)),
        ).first()
        if bins_after == bins_before or num_underfull == -(-num_tokens // capacity):
            break

    assignments = reduce(DataFrame.union, full_bin_dfs, underfull).select(
        "item", "bin", "offset"
    )
    joined, result_col = join_results(pieces, {"item": F.col(id_col)}, assignments)
    output_cols = {
        "sequence_id": F.col(result_col)["bin"],
        "offset": F.col(result_col)["offset"],
    }
    return joined.withColumns(output_cols).drop(id_col, result_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids`` and ``n_tokens``.

    ``doc_ids`` and ``offsets`` hold each segment's source document and start position.
    """
    segments = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "segments"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), segments
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("segments.doc_id").alias("doc_ids"),
        F.col("segments.offset").alias("offsets"),
        F.aggregate("segments.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )


def improve_packing(
    sizes: list[int], bins: list[list[int]], capacity: int
) -> list[list[int]]:
    """Return the bins (indices into ``sizes``) once no improving move remains; some may be empty."""
    bins = [list(items) for items in bins]
    while _SwapPass(sizes, bins, capacity).run():
        pass
    return bins


def _run_search_round(
    items: DataFrame, capacity: int, num_lanes: int, round_idx: int
) -> DataFrame:
    def search_lane(lane_table: pa.Table) -> pa.Table:
        return _search_lane(lane_table, capacity)

    lane_id = F.pmod(F.xxhash64("bin", F.lit(round_idx)), F.lit(num_lanes))
    return (
        items.select("item", "length", "bin", lane_id.alias("lane"))
        # Lanes are small but CPU-intensive, so Spark must not coalesce their partitions.
        .repartition(num_lanes, "lane")
        .groupBy("lane")
        .applyInArrow(
            search_lane,
            "item BIGINT, length BIGINT, bin BIGINT, offset BIGINT, fill BIGINT",
        )
    )


def _search_lane(lane_table: pa.Table, capacity: int) -> pa.Table:
    lane_table = lane_table.sort_by([("bin", "ascending"), ("item", "ascending")])
    bin_ids, starts = np.unique(lane_table["bin"].to_numpy(), return_index=True)
    bounds = [*starts.tolist(), len(lane_table)]
    initial_bins = [list(range(start, stop)) for start, stop in zip(bounds, bounds[1:])]
    bins = improve_packing(lane_table["length"].to_pylist(), initial_bins, capacity)

    counts = np.array([len(items) for items in bins])
    packed = lane_table.select(["item", "length"]).take(
        [item for items in bins for item in items]
    )
    prefix_sums = np.append(0, np.cumsum(packed["length"].to_numpy()))
    ends = np.cumsum(counts)
    return pa.table(
        {
            "item": packed["item"],
            "length": packed["length"],
            "bin": np.repeat(bin_ids, counts),
            "offset": prefix_sums[:-1] - np.repeat(prefix_sums[ends - counts], counts),
            "fill": np.repeat(prefix_sums[ends] - prefix_sums[ends - counts], counts),
        }
    )


class _BundleIndex:
    """Bundles indexed by size. Stale bundles (split or no longer available) are removed lazily."""

    def __init__(self, donor_by_item: list[int | None]) -> None:
        self._sellers = donor_by_item
        self._sizes: list[int] = []
        self._bundles: dict[int, list[_Bundle]] = {}

    def add(self, size: int, bundle: _Bundle) -> None:
        if size not in self._bundles:
            insort(self._sizes, size)
        self._bundles.setdefault(size, []).append(bundle)

    def largest(self, lower: int, upper: int) -> tuple[int, _Bundle] | None:
        """Return ``(size, bundle)`` for the largest bundle with ``lower < size <= upper``, if any."""
        idx = bisect_right(self._sizes, upper) - 1
        while idx >= 0 and (size := self._sizes[idx]) > lower:
            bundles = self._bundles[size]
            while bundles:
                donor = self._sellers[bundles[-1][0]]
                if donor is not None and donor == self._sellers[bundles[-1][-1]]:
                    return size, bundles[-1]
                bundles.pop()
            del self._bundles[size], self._sizes[idx]
            idx -= 1
        return None


class _SwapPass:
    """One pass over a lane, in which each bin, fullest first, takes pieces from pending bins."""

    def __init__(self, sizes: list[int], bins: list[list[int]], capacity: int) -> None:
        self._sizes = sizes
        self._bins = bins
        self._capacity = capacity
        self._fills = [self._size(items) for items in bins]
        # The pending (donor) bin that holds each piece, or None if the piece is unavailable.
        self._sellers: list[int | None] = [None] * len(sizes)
        self._singles, self._pairs = _BundleIndex(self._sellers), _BundleIndex(
            self._sellers
        )

    def run(self) -> int:
        """Process every underfull bin and return the number of moves made."""
        fills, num_moves = self._fills, 0
        pending = [
            (-fill, idx) for idx, fill in enumerate(fills) if 0 < fill < self._capacity
        ]
        heapq.heapify(pending)
        # Equal-sized bundles are taken in LIFO order, which drains the least-filled bins first.
        for _, donor in sorted(pending):
            self._offer(donor, self._bins[donor])
        while pending:
            neg_fill, receiver = heapq.heappop(pending)
            if (
                -neg_fill != fills[receiver]
                or self._sellers[self._bins[receiver][0]] is None
            ):
                continue
            for item in self._bins[receiver]:
                self._sellers[item] = None
            while move := self._best_step(receiver):
                outgoing, incoming = move
                donor = self._sellers[incoming[0]]
                self._shift(incoming, donor, receiver)
                self._shift(outgoing, receiver, donor)
                num_moves += 1
                if fills[donor]:
                    self._offer(donor, outgoing)
                    heapq.heappush(pending, (-fills[donor], donor))
        return num_moves

    def _best_step(self, receiver: int) -> tuple[_Bundle, _Bundle] | None:
        """Return ``(outgoing, incoming)`` for the best-fit piece, or else the highest-gain swap."""
        free_space = self._capacity - self._fills[receiver]
        if not free_space:
            return None
        if match := self._singles.largest(0, free_space):
            return (), match[1]
        best_gain, best_move = 0, None
        candidates = self._examples(receiver)
        for outgoing in chain(zip(candidates), combinations(candidates, 2)):
            size = self._size(outgoing)
            for index in (
                (self._singles, self._pairs) if len(outgoing) == 1 else (self._singles,)
            ):
                if match := index.largest(size + best_gain, size + free_space):
                    best_gain = match[0] - size
                    best_move = (outgoing, match[1])
            if best_gain == free_space:
                break
        return best_move

    def _offer(self, donor: int, items: Sequence[int]) -> None:
        """Index ``items`` as available, both singly and paired with the donor's other pieces."""
        for item in items:
            self._sellers[item] = donor
            self._singles.add(self._sizes[item], (item,))
        if new_items := set(items):
            for pair in combinations(self._examples(donor), 2):
                if not new_items.isdisjoint(pair):
                    self._pairs.add(self._size(pair), pair)

    def _examples(self, bin_idx: int) -> list[int]:
        """Return up to two of a bin's pieces per size, which covers every distinct swap."""
        by_size: dict[int, list[int]] = {}
        for item in self._bins[bin_idx]:
            by_size.setdefault(self._sizes[item], []).append(item)
        return [item for items in by_size.values() for item in items[-2:]]

    def _shift(self, bundle: _Bundle, source: int, target: int) -> None:
        for item in bundle:
            self._bins[source].remove(item)
            self._bins[target].append(item)
            self._fills[source] -= self._sizes[item]
            self._fills[target] += self._sizes[item]
            self._sellers[item] = None

    def _size(self, items: Sequence[int]) -> int:
        return sum(map(self._sizes.__getitem__, items))
