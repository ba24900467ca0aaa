"""Exact proportionate-fair (Pfair) scheduling for arbitrary weights, parallelised by slot range.

Block ``j`` of a source with share ``w`` is released at slot ``floor(j / w)`` and is due by slot
``ceil((j + 1) / w)``. Assigning each slot to the released block with the earliest deadline meets
all deadlines, so after any number of slots each source is less than one block away from its share
(Baruah et al., "Proportionate Progress", 1996).

To schedule a slot range (identified by the ``stretch`` column), a task needs the blocks still
pending at its start. No slot is ever idle, so the queue length depends only on the releases, and
the pending blocks are those with the latest deadlines. Each task therefore first records the
carryover blocks that are due after its range, at most one per source, and the minimum queue length
after each. A single pass over these records gives the initial queue for every range.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions.numbers import explode_numbers
from logflow.llm.batches import map_batches

# Slots per range. Ranges are larger when there are very many sources.
STRETCH_SLOTS = 1 << 18
_SLOTS_PER_SOURCE = 16

# (deadline, source index, block index within the source). The smallest has the highest priority.
Block = tuple[int, int, int]

_BLOCK_COLUMNS = ("deadline", "number", "block")
_CARRYOVER_COLUMNS = ("stretch", "turn", "shortest", *_BLOCK_COLUMNS)
_SCHEDULE_COLUMNS = ("block", "release", "deadline", "slot")


def pfair_schedule(weights: DataFrame, num_slots: int) -> DataFrame:
    """Schedule the first ``num_slots`` slots, given an integer ``weight`` for each ``source``.

    Sources must be unique and non-null, and weights positive. The result has ``source``, ``block``,
    ``release``, ``deadline`` and ``slot``. Deadline ties go to the source that sorts first.
    """
    range_size = max(STRETCH_SLOTS, _SLOTS_PER_SOURCE * weights.count())
    num_ranges = max(-(-num_slots // range_size), 1)
    range_col = explode_numbers(range(num_ranges)).alias("stretch")
    range_weights = weights.select("source", "weight", range_col).withColumn(
        "stretch", F.col("stretch").cast("long")
    )
    # The input is small but compute-heavy, so set the partition count explicitly, not by data size.
    range_weights = range_weights.repartition(num_ranges, "stretch")

    def unpack_group(group: pa.Table) -> tuple[pa.Table, list[int], range]:
        group, start = group.sort_by("source"), group["stretch"][0].as_py() * range_size
        return (
            group,
            group["weight"].to_pylist(),
            range(start, min(start + range_size, num_slots)),
        )

    def compute_carryovers(group: pa.Table) -> pa.Table:
        _, source_weights, slot_range = unpack_group(group)
        carryovers = enumerate(find_carryover_blocks(source_weights, slot_range))
        rows = (
            (slot_range.start // range_size, i, min_length, *(b or [None] * 3))
            for i, (b, min_length) in carryovers
        )
        return _to_arrow_table(rows, _CARRYOVER_COLUMNS)

    def propagate_queues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        queue = []
        for range_id, range_rows in groupby(rows, itemgetter(0)):
            carryovers = (
                (None if row[3] is None else row[3:], row[2]) for row in range_rows
            )
            queue = advance_queue(queue, carryovers, (range_id + 1) * range_size)
            queue_table = _to_arrow_table(
                ((range_id + 1, *block) for block in queue),
                ("stretch", *_BLOCK_COLUMNS),
            )
            yield from queue_table.to_batches()

    def schedule_range(group: pa.Table, queue_table: pa.Table) -> pa.Table:
        group, source_weights, slot_range = unpack_group(group)
        period = sum(source_weights)
        queue = zip(*queue_table.select(_BLOCK_COLUMNS).to_pydict().values())
        rows = (
            (
                source_index,
                block,
                block * period // source_weights[source_index],
                deadline,
                slot,
            )
            for slot, (deadline, source_index, block) in zip(
                slot_range,
                schedule_earliest_deadline_first(source_weights, slot_range, queue),
            )
        )
        schedule = _to_arrow_table(rows, ("number", *_SCHEDULE_COLUMNS))
        return schedule.set_column(
            0, "source", group["source"].take(schedule["number"])
        )

    non_final_ranges = range_weights.filter(F.col("stretch") < num_ranges - 1).groupBy(
        "stretch"
    )
    carryovers = non_final_ranges.applyInArrow(
        compute_carryovers, _long_schema(_CARRYOVER_COLUMNS)
    )
    carryovers = carryovers.repartition(1).sortWithinPartitions("stretch", "turn")
    initial_queues = map_batches(
        carryovers, propagate_queues, _long_schema(("stretch", *_BLOCK_COLUMNS))
    )
    by_range = range_weights.groupBy("stretch").cogroup(
        initial_queues.groupBy("stretch")
    )
    return by_range.applyInArrow(
        schedule_range, f"source string, {_long_schema(_SCHEDULE_COLUMNS)}"
    )


def schedule_earliest_deadline_first(
    weights: Sequence[int], slot_range: range, pending: Iterable[Block] = ()
) -> Iterator[Block]:
    """Yield the released block with the earliest deadline for each slot in ``slot_range``."""
    queue = sorted(pending)
    for released in _iter_releases(weights, slot_range):
        for block in released:
            heapq.heappush(queue, block)
        yield heapq.heappop(queue)


def find_carryover_blocks(
    weights: Sequence[int], slot_range: range
) -> Iterator[tuple[Block | None, int]]:
    """Yield the blocks released in ``slot_range`` and due after it, with minimum queue lengths.

    Each minimum covers the slots until the next such release. The first record has no block and
    covers the slots before any such release.
    """
    period = sum(weights)
    queue_length = (
        sum(-(-slot_range.start * weight // period) for weight in weights)
        - slot_range.start
    )
    last_block, min_length = None, len(weights)
    for released in _iter_releases(weights, slot_range):
        for block in released:
            if block[0] > slot_range.stop:
                yield last_block, min_length
                last_block, min_length = block, len(weights)
        queue_length += len(released) - 1
        min_length = min(min_length, queue_length)
    yield last_block, min_length


def advance_queue(
    pending: Iterable[Block], carryovers: Iterable[tuple[Block | None, int]], end: int
) -> list[Block]:
    """Return the queue at a range's ``end`` from its initial queue and ``find_carryover_blocks``."""
    queue = sorted(block for block in pending if block[0] > end)
    for block, min_length in carryovers:
        if block is not None:
            heapq.heappush(queue, block)
        while len(queue) > min_length:
            heapq.heappop(queue)
    return queue


def _iter_releases(weights: Sequence[int], slot_range: range) -> Iterator[list[Block]]:
    """Yield the blocks released at each slot. Python integers keep this exact at any scale."""
    period = sum(weights)
    first_blocks = (-(-slot_range.start * weight // period) for weight in weights)
    release_heap = sorted(
        (block * period // weights[i], i, block) for i, block in enumerate(first_blocks)
    )
    for slot in slot_range:
        released = []
        while release_heap[0][0] == slot:
            _, source_index, block = release_heap[0]
            next_release, remainder = divmod(
                (block + 1) * period, weights[source_index]
            )
            released.append((next_release + (remainder > 0), source_index, block))
            heapq.heapreplace(release_heap, (next_release, source_index, block + 1))
        yield released


def _to_arrow_table(rows: Iterable[tuple], columns: Sequence[str]) -> pa.Table:
    return pa.Table.from_struct_array(
        pa.array(rows, pa.struct(dict.fromkeys(columns, pa.int64())))
    )


def _long_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} long" for name in columns)
