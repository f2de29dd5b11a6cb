"""Plan sequence layouts from a histogram of piece lengths using non-negative least squares.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Lengths are
quantized to a grid, all patterns of a few pieces that fill a sequence are enumerated, and repeat
counts are fitted so that the patterns sum to the histogram. The counts are rounded, actual pieces
are assigned, and the rest are packed into gaps and new sequences using best-fit decreasing.

The cost depends only on the sequence length, not on the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np

_GRID_STEPS = 256
_PATTERN_PIECES = 3
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Layout:
    """The piece lengths shared by ``repeats`` sequences, each with ``room`` unused tokens."""

    runs: tuple[tuple[int, int], ...]
    """``(length, count)`` pairs, one per run of consecutive equal-length pieces."""
    room: int
    repeats: int


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts with exactly one slot for each piece in the length ``histogram``."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must be from 1 to {capacity} tokens long.")
    remaining = Counter(histogram)
    layouts = (
        [Layout(((capacity, 1),), 0, remaining.pop(capacity))]
        if capacity in remaining
        else []
    )
    for pattern, repeats in fit_patterns(remaining, capacity):
        layouts += _fill_pattern(pattern, repeats, remaining, capacity)
    return _pack_residuals(layouts, remaining, capacity)


def fit_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return fitted patterns (maximum slot lengths, descending) and their rounded repeat counts."""
    steps = min(capacity, _GRID_STEPS)
    grid = np.rint(np.arange(capacity + 1) * steps / capacity).astype(int)
    target_counts = np.zeros(steps + 1)
    np.add.at(target_counts, grid[list(histogram)], list(histogram.values()))
    patterns = list(_integer_partitions(steps, _PATTERN_PIECES, steps))
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=steps + 1) for pattern in patterns]
    ).T
    # Weight residuals by token length, since leftover short pieces are easy to pack.
    weights = np.arange(steps + 1) / steps
    counts = np.rint(nnls(packing_matrix * weights[:, None], target_counts * weights))
    max_lengths = np.searchsorted(grid, np.arange(steps + 1), side="right") - 1
    return [
        (max_lengths[list(patterns[i])].tolist(), int(counts[i]))
        for i in np.flatnonzero(counts)
    ]


def nnls(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``||matrix @ x - target||`` using Lawson-Hanson.

    The active set has no more columns than the matrix has rows, so rounding error stays small.
    """
    active, coeffs = np.empty(0, int), np.empty(0)
    residual = target
    threshold = _TOLERANCE * np.linalg.norm(target)
    while (gradient := residual @ matrix).max() > threshold:
        active = np.append(active, gradient.argmax())
        coeffs = np.append(coeffs, 0.0)
        while True:
            columns = matrix[:, active]
            solution = np.linalg.solve(columns.T @ columns, columns.T @ target)
            if (solution > 0).all():
                break
            step_sizes = np.where(
                solution <= 0,
                coeffs / np.maximum(coeffs - solution, _TOLERANCE),
                np.inf,
            )
            coeffs = coeffs + step_sizes.min() * (solution - coeffs)
            active = np.delete(active, step_sizes.argmin())
            coeffs = np.delete(coeffs, step_sizes.argmin())
        coeffs = solution
        prev_residual = residual
        residual = target - columns @ solution
        if residual @ residual >= prev_residual @ prev_residual:
            break
    return np.bincount(active, coeffs, matrix.shape[1])


def _integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield the integer partitions of ``total`` with at most ``max_parts`` non-increasing parts."""
    if total == 0:
        yield ()
    elif max_parts:
        for first in range(min(total, max_value), (total - 1) // max_parts, -1):
            yield from (
                (first, *rest)
                for rest in _integer_partitions(total - first, max_parts - 1, first)
            )


def _fill_pattern(
    pattern: list[int], repeats: int, remaining: Counter[int], capacity: int
) -> list[Layout]:
    """Consume pieces from ``remaining`` for a pattern while they can still fill a sequence.

    Each slot gets the longest piece that fits; the last slot may use all remaining capacity.
    """
    max_padding = capacity // _GRID_STEPS
    layouts = []
    while repeats:
        lengths, selected, free_space = sorted(+remaining), Counter(), capacity
        for limit in [*pattern[:-1], capacity]:
            if index := bisect_right(lengths, min(limit, free_space)):
                length = lengths[index - 1]
                selected[length] += 1
                free_space -= length
                if selected[length] == remaining[length]:
                    del lengths[index - 1]
        if free_space > max_padding:
            break
        count = min(
            repeats,
            *(
                remaining[length] // per_sequence
                for length, per_sequence in selected.items()
            ),
        )
        remaining.subtract(
            {length: per_sequence * count for length, per_sequence in selected.items()}
        )
        layouts.append(Layout(tuple(selected.items()), free_space, count))
        repeats -= count
    return layouts


def _pack_residuals(
    layouts: list[Layout], remaining: Counter[int], capacity: int
) -> list[Layout]:
    """Pack remaining pieces using best-fit decreasing, batching sequences that share a layout."""

    def get_free_space(layout: Layout) -> int:
        return layout.room

    layouts = sorted(
        [*layouts, Layout((), capacity, remaining.total())], key=get_free_space
    )
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            best_fit = layouts.pop(bisect_left(layouts, length, key=get_free_space))
            per_sequence = min(best_fit.room // length, count)
            repeats = min(best_fit.repeats, count // per_sequence)
            runs = (*best_fit.runs, (length, per_sequence))
            insort(
                layouts,
                Layout(runs, best_fit.room - per_sequence * length, repeats),
                key=get_free_space,
            )
            if repeats < best_fit.repeats:
                insort(
                    layouts,
                    replace(best_fit, repeats=best_fit.repeats - repeats),
                    key=get_free_space,
                )
            count -= per_sequence * repeats
    return [layout for layout in layouts if layout.runs]
