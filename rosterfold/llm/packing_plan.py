"""Build a sequence packing plan from the histogram of piece lengths.

Lengths are rounded to a coarse grid, and every combination of a few lengths that fills a window is
enumerated. Non-negative least squares finds the repeat counts that best reproduce the histogram
(Krell, Kosec, Perez and Fitzgibbon, "Efficient Sequence Packing without Cross-contamination",
2021). The counts are rounded, and each combination is filled with actual lengths whose rounding
errors cancel. Remaining pieces are packed greedily, and those that cannot be packed within the
padding limit are concatenated end to end.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

GRID_STEPS = 64
MAX_PACKING_DEPTH = 6

SOLVED = "solved"
GREEDY = "greedy"
END_TO_END = "end to end"


class Run(NamedTuple):
    """Placement of `pieces` pieces of one `length`, starting at rank `first` within that length.

    `position` is a global token offset across all sequences. The first `abreast` pieces are placed
    contiguously from `position`, the next `abreast` at the same offset in the following sequence,
    and so on. Only pieces in `END_TO_END` runs may cross a sequence boundary.
    """

    length: int
    first: int
    pieces: int
    abreast: int
    position: int
    method: str


def integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield each partition of `total` into at most `max_parts` descending parts <= `max_value`."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, max_value), (total - 1) // max_parts, -1):
        yield from (
            (first, *rest)
            for rest in integer_partitions(total - first, max_parts - 1, first)
        )


def solve_nnls(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes the norm of `matrix @ x - target` (Lawson-Hanson method)."""
    columns, values = np.empty(0, int), np.empty(0)
    tolerance = 1e-9 * np.abs(target @ matrix).max()
    for _ in range(30 * len(target)):
        gradient = (target - matrix[:, columns] @ values) @ matrix
        gradient[columns] = 0
        if gradient.max() <= tolerance:
            break
        columns, values = np.append(columns, gradient.argmax()), np.append(values, 0)
        while (unconstrained := np.linalg.lstsq(matrix[:, columns], target)[0]).min(
            initial=0
        ) < 0:
            negative = np.flatnonzero(unconstrained < 0)
            steps = values[negative] / (values[negative] - unconstrained[negative])
            values = values + steps.min() * (unconstrained - values)
            columns, values = (
                np.delete(x, negative[steps.argmin()]) for x in (columns, values)
            )
        values = unconstrained
    solution = np.zeros(matrix.shape[1])
    solution[columns] = values
    return solution


def plan_runs(histogram: np.ndarray, max_padding: int) -> list[Run]:
    """Return runs that place every piece, given piece counts by length from 0 to the window size.

    Every sequence except the last has at most `max_padding` tokens of padding. Each packing pattern
    exhausts either a length or a combination's repeat count, so the plan size depends only on the
    window size.
    """
    inventory = _PieceInventory(histogram, max_padding)
    for nominal_lengths, repeats in _solve_combinations(histogram):
        while repeats and (pattern := inventory.filling(nominal_lengths)):
            repeats -= inventory.repeat(pattern, repeats, SOLVED)
    for length in range(inventory.window, 0, -1):
        while inventory.left[length] and (pattern := inventory.filling([length])):
            inventory.repeat(pattern, inventory.left[length], GREEDY)
    inventory.lay_end_to_end()
    return inventory.runs


def _solve_combinations(histogram: np.ndarray) -> list[tuple[list[float], int]]:
    """Return the nominal lengths and rounded repeat count of each selected combination."""
    window = len(histogram) - 1
    steps = min(GRID_STEPS, window)
    combinations = list(integer_partitions(steps, MAX_PACKING_DEPTH, steps))
    # Weight the matrix and the target by tokens rather than pieces, as long pieces are harder to place.
    usage_matrix = np.array(
        [np.bincount(sizes, sizes, steps + 1) for sizes in combinations]
    ).T
    grid_sizes = np.rint(np.arange(window + 1) * steps / window).astype(int)
    repeats = np.rint(
        solve_nnls(usage_matrix, np.bincount(grid_sizes, histogram * grid_sizes))
    )
    return [
        ([size * window / steps for size in combinations[i]], int(repeats[i]))
        for i in np.flatnonzero(repeats)
    ]


class _PieceInventory:
    """Tracks unassigned piece counts by length (`left`) and the assignments made so far (`runs`)."""

    def __init__(self, histogram: np.ndarray, max_padding: int):
        self.window = len(histogram) - 1
        self.left = histogram.copy()
        self.runs = []
        self._histogram = histogram
        self._max_padding = max_padding
        self._position = 0

    def filling(self, nominal_lengths: Sequence[float]) -> Counter | None:
        """Build a packing pattern from lengths near the nominal ones, then add the longest that fit.

        Returns None if a nominal length has no match or the pattern exceeds the padding limit.
        """
        available = self.left.copy()
        pattern = Counter()
        space = self.window
        half_step = self.window / min(GRID_STEPS, self.window) / 2
        for i, size in enumerate(nominal_lengths):
            min_length = math.ceil(size - half_step)
            candidates = min_length + np.flatnonzero(
                available[min_length : min(int(size + half_step), space) + 1]
            )
            if not len(candidates):
                return None
            # Allow as much error as the next length can offset. Break ties by the highest count.
            pending = nominal_lengths[i + 1 :]
            error = np.abs(candidates - (space - sum(pending))).clip(
                half_step if pending else 0
            )
            length = int(candidates[np.lexsort((-available[candidates], error))[0]])
            pattern[length] += 1
            available[length], space = available[length] - 1, space - length
        while len(candidates := np.flatnonzero(available[: space + 1])):
            length = int(candidates[-1])
            count = min(int(available[length]), space // length)
            pattern[length] += count
            available[length], space = available[length] - count, space - count * length
        return pattern if space <= self._max_padding else None

    def repeat(self, pattern: Counter, max_repeats: int, method: str) -> int:
        """Apply `pattern` as often as the inventory and `max_repeats` allow, and return the count."""
        repeats = int(
            min(max_repeats, *(self.left[length] // n for length, n in pattern.items()))
        )
        position = self._position
        for length, per_sequence in pattern.items():
            self._take(length, repeats * per_sequence, per_sequence, position, method)
            position += per_sequence * length
        self._position += repeats * self.window
        return repeats

    def lay_end_to_end(self) -> None:
        for length in np.flatnonzero(self.left)[::-1].tolist():
            num_pieces = int(self.left[length])
            self._take(length, num_pieces, num_pieces, self._position, END_TO_END)
            self._position += num_pieces * length

    def _take(
        self,
        length: int,
        num_pieces: int,
        per_sequence: int,
        position: int,
        method: str,
    ) -> None:
        first_rank = int(self._histogram[length] - self.left[length])
        self.runs.append(
            Run(length, first_rank, num_pieces, per_sequence, position, method)
        )
        self.left[length] -= num_pieces
