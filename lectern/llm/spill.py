"""A priority queue that may grow beyond the memory of a task."""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator


class SpillingQueue:
    """Gives back tuples, the smallest first.

    Beyond `limit` tuples, what is held is written in order to a scratch file without a
    name, as Spark's own sorts do; it vanishes with the task that made it, and a repeated
    task starts anew.
    """

    def __init__(self, limit: int = 500_000) -> None:
        self.limit = limit
        self.held: list[tuple] = []
        self.runs: list[tuple[tuple, int, Iterator[tuple]]] = []  # first tuple, number and rest of each file
        self.number = 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self.held, item)
        if len(self.held) > self.limit:
            self._spill()

    def _spill(self) -> None:
        file = tempfile.TemporaryFile()
        self.held.sort()
        for start in range(0, len(self.held), 1000):
            pickle.dump(self.held[start : start + 1000], file)
        self.held = []
        file.seek(0)

        def rest() -> Iterator[tuple]:
            with file:
                while True:
                    try:
                        yield from pickle.load(file)
                    except EOFError:
                        return

        self.number += 1
        self._advance(self.number, rest())

    def _advance(self, number: int, run: Iterator[tuple]) -> None:
        first = next(run, None)
        if first is not None:
            heapq.heappush(self.runs, (first, number, run))

    def first(self) -> tuple | None:
        """The smallest tuple, which stays; None if there is none."""
        if self.runs and (not self.held or self.runs[0][0] < self.held[0]):
            return self.runs[0][0]
        return self.held[0] if self.held else None

    def pop(self) -> tuple:
        if self.runs and (not self.held or self.runs[0][0] < self.held[0]):
            item, number, run = heapq.heappop(self.runs)
            self._advance(number, run)
            return item
        return heapq.heappop(self.held)
