"""Proportionate-fair (Pfair) scheduling (Baruah et al., 1996), split into segments that tasks compute independently.

Block j of a source with weight w is released at slot floor(j / w) and due before slot ceil((j + 1) / w). Each slot
is assigned to the released block with the earliest deadline. After any number of slots, every source is then less
than one block away from its exact share. Only integer arithmetic is used, so this holds for any weights and length.

A segment depends on earlier slots only through its backlog: the blocks that were released but not yet scheduled, at
most one per source. Each segment is first scheduled with an empty backlog. The actual backlogs are then derived with
Lindley's recursion for queues, without a second pass over the slots.
"""

from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush, nlargest
from itertools import pairwise


class PfairWindows:
    """Scheduling windows for the blocks of sources with the given integer shares. Sources are indexed from 0."""

    def __init__(self, shares: Iterable[int]):
        self.shares = list(shares)
        self.period = sum(self.shares)

    def release(self, source: int, block: int) -> int:
        """Return the earliest slot in which a block can be scheduled."""
        return block * self.period // self.shares[source]

    def deadline(self, source: int, block: int) -> int:
        """Return a block's exclusive deadline: it must be scheduled before this slot."""
        return -(-(block + 1) * self.period // self.shares[source])

    def released_before(self, slot: int) -> list[int]:
        """Return the number of blocks released per source before ``slot``."""
        return [-(-slot * share // self.period) for share in self.shares]

    def fill(
        self, start: int, stop: int, scheduled_counts: Sequence[int]
    ) -> Iterator[int]:
        """Yield the source for each slot in ``[start, stop)``, given the blocks already scheduled per source.

        Deadline ties go to the lower source index. Slots with no released block are skipped, which can only
        happen if a backlog was omitted.
        """
        next_blocks = list(scheduled_counts)
        ready_heap = []
        pending_heap = sorted(
            (self.release(source, block), source)
            for source, block in enumerate(next_blocks)
        )
        for slot in range(start, stop):
            while pending_heap and pending_heap[0][0] <= slot:
                _, source = heappop(pending_heap)
                heappush(
                    ready_heap, (self.deadline(source, next_blocks[source]), source)
                )
            if ready_heap:
                _, source = heappop(ready_heap)
                next_blocks[source] += 1
                heappush(
                    pending_heap, (self.release(source, next_blocks[source]), source)
                )
                yield source

    def own_backlog(self, start: int, stop: int) -> list[int]:
        """Return the sources with an unscheduled block at the end of a segment that starts with an empty backlog."""
        scheduled_counts = self.released_before(start)
        for source in self.fill(start, stop, tuple(scheduled_counts)):
            scheduled_counts[source] += 1
        return [
            source
            for source, count in enumerate(self.released_before(stop))
            if count > scheduled_counts[source]
        ]

    def placed_before(
        self, bounds: Sequence[int], local_backlogs: Iterable[list[int]]
    ) -> list[list[int]]:
        """Count the blocks scheduled per source before each boundary, given each segment's ``own_backlog``.

        For any priority cutoff, a segment carries over the larger of two sets: the blocks that exceed its capacity,
        or those in its local backlog. The first boundary must be 0.
        """
        backlog, scheduled_counts = set(), [self.released_before(0)]
        for (start, stop), local_backlog in zip(
            pairwise(bounds), local_backlogs, strict=True
        ):
            released_at_start, released_at_stop = self.released_before(
                start
            ), self.released_before(stop)
            last_released = [
                (self.deadline(source, count - 1), source)
                for source, count in enumerate(released_at_stop)
            ]
            candidates = [
                (deadline, source)
                for deadline, source in last_released
                if source in backlog
                or released_at_stop[source] > released_at_start[source]
            ]
            overflow = sorted(nlargest(sum(released_at_stop) - stop, candidates))
            carryover = [
                *map(
                    min,
                    overflow,
                    sorted(last_released[source] for source in local_backlog),
                ),
                *overflow[len(local_backlog) :],
            ]
            backlog = {source for _, source in carryover}
            scheduled_counts.append(
                [
                    count - (source in backlog)
                    for source, count in enumerate(released_at_stop)
                ]
            )
        return scheduled_counts
