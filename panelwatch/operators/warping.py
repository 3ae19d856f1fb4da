"""Series compared by dynamic time warping: as alike as they are when one may run some days late."""

from __future__ import annotations

import numpy as np

#: Others whose distances are worked out together, before the bounds are looked at again.
AT_ONCE = 16


def warped_distances(x: np.ndarray, others: np.ndarray, days: np.ndarray, shift: int) -> np.ndarray:
    """The least sum of squared differences between ``x`` and each of ``others`` over a pairing of their days.

    A pairing begins with both first days and ends with both last; each step
    moves on by one day in either or both; paired days lie at most ``shift``
    apart. Pairs whose places add up to the same number do not depend on each
    other, so one sum after the other is worked out for all of them.
    """
    n = len(x)
    # Place i of x is kept at i + 1; outside the allowed days, costs stay infinite.
    cost = [np.full((len(others), n + 1), np.inf) for _ in range(3)]
    used = [(0, -1)] * 3
    low = 0
    for total in range(2 * n - 1):
        low = max(low, total - n + 1)
        while low < total - low and days[total - low] - days[low] > shift:
            low += 1
        high = total - low
        now, last, before = (cost[(total - back) % 3] for back in range(3))
        a, b = used[total % 3]
        now[:, a + 1 : b + 2] = np.inf
        used[total % 3] = (low, high)
        least = np.minimum(np.minimum(last[:, low : high + 1], last[:, low + 1 : high + 2]), before[:, low : high + 1])
        if total == 0:
            least = np.zeros_like(least)
        now[:, low + 1 : high + 2] = least + (x[low : high + 1] - others[:, low : high + 1][:, ::-1]) ** 2
    return cost[(2 * n - 2) % 3][:, n]


def envelopes(series: np.ndarray, days: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Per series and day, the lowest and highest value on the days that it may be paired with."""
    first, end = np.searchsorted(days, days - shift), np.searchsorted(days, days + shift, side="right")
    spans = [series[:, a:b] for a, b in zip(first, end)]
    return np.stack([s.min(axis=1) for s in spans], axis=1), np.stack([s.max(axis=1) for s in spans], axis=1)


def _outside(x: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """What the values lie outside the envelopes, squared and summed: never more than the warped distance."""
    return (np.maximum(np.maximum(x - highs, lows - x), 0) ** 2).sum(axis=1)


def most_similar(
    x: np.ndarray, others: np.ndarray, lows: np.ndarray, highs: np.ndarray, days: np.ndarray, shift: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places and warped distances of the others that can be among the ``k`` most similar to ``x``, ties included.

    ``lows`` and ``highs`` are the envelopes of the others. Others are taken in
    the order of their lower bounds, until these exceed the k-th distance found.
    """
    low, high = envelopes(x[None], days, shift)
    bounds = np.maximum(_outside(x, lows, highs), _outside(others, low, high))
    order = np.argsort(bounds, kind="stable")
    places, found = order[:0], np.zeros(0)
    while len(places) < len(order):
        if len(found) >= k and bounds[order[len(places)]] > np.partition(found, k - 1)[k - 1] * (1 + 1e-9):
            break
        more = order[len(places) : len(places) + AT_ONCE]
        places, found = np.concatenate([places, more]), np.concatenate([found, warped_distances(x, others[more], days, shift)])
    return places, found
