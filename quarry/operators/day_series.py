"""Fits over one entity's values in time order: the closest series that never falls, and periods of steady level.

Both take an entity's whole series at once. Callers reduce it to a row for each day first,
so its length is bounded by the calendar, whatever the number of rows.
"""

from __future__ import annotations

import numpy as np


def never_falling(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The series closest to ``values`` in weighted squared error that never falls (pool adjacent violators).

    Wherever a value falls below the one before, both are replaced by their mean, until
    nothing falls. Values that need no change stay exactly as they are.
    """
    level, weight, length = [], [], []
    for value, w in zip(values.tolist(), weights.tolist()):
        level.append(value)
        weight.append(w)
        length.append(1)
        while len(level) > 1 and level[-2] > level[-1]:
            value, w, n = level.pop(), weight.pop(), length.pop()
            level[-1] += (value - level[-1]) * (w / (w + weight[-1]))
            weight[-1] += w
            length[-1] += n
    return np.repeat(np.array(level, dtype=np.float64), length)


def steady_periods(values: np.ndarray, penalty: float) -> list[int]:
    """Where the cheapest division into periods of neighbouring values starts each period.

    A division costs the squared differences from the periods' means, plus, for each period,
    the share ``penalty`` of the squared differences from the overall mean. Equally cheap
    divisions are decided by the number of periods. The best division up to each value
    extends one up to an earlier value; an earlier value is dropped for good once it costs
    more even without the penalty of a new period (pruned dynamic programming).
    """
    n = len(values)
    scale = np.abs(values).max(initial=0.0) or 1.0
    centred = values / scale
    centred = centred - centred.mean() if n else centred
    sums, squares = np.concatenate([[0.0], np.cumsum(centred)]), np.concatenate([[0.0], np.cumsum(centred**2)])
    total = squares[-1]
    step, tie = penalty * total, 1e-11 * total
    cost, periods, start = np.zeros(n + 1), np.zeros(n + 1, dtype=np.int64), np.zeros(n + 1, dtype=np.int64)
    cost[0] = -step
    open_starts = np.zeros(0, dtype=np.int64)
    for end in range(1, n + 1):
        open_starts = np.append(open_starts, end - 1)
        spread = squares[end] - squares[open_starts] - (sums[end] - sums[open_starts]) ** 2 / (end - open_starts)
        reached = cost[open_starts] + np.maximum(spread, 0.0)
        cheapest = np.flatnonzero(reached <= reached.min() + tie)
        best = cheapest[periods[open_starts[cheapest]].argmin()]
        cost[end], start[end] = reached[best] + step, open_starts[best]
        periods[end] = periods[start[end]] + 1
        open_starts = open_starts[reached <= cost[end] + tie]
    starts, end = [], n
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]
