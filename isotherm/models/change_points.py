"""Change point detection for a single series by comparison with its neighbours. NumPy only.

Differencing two nearby series cancels shared weather and exposes a level shift in either. The
shift is attributed to the target series if most neighbours detect it at the same time (after Menne
and Williams, "Homogenization of temperature series via pairwise comparisons", 2009). With only one
usable neighbour, the target series must also show most of the shift on its own.
"""

from collections.abc import Iterable

import numpy as np

# Means are compared over up to WINDOW readings on either side, and never fewer than MIN_OVERLAP.
WINDOW = 60
MIN_OVERLAP = 12
# Detection thresholds: the score in standard errors and the shift in degrees.
MIN_SCORE = 5.0
MIN_SHIFT = 0.3
# Fraction of a shift that the target series must show on its own if only one neighbour is usable.
MIN_OWN_SHARE = 0.6
# A neighbour is excluded where its pairwise noise exceeds this multiple of the best neighbour's.
MAX_NOISE_RATIO = 2.0

_CLIP_DEVIATIONS = 4.0
_NOISE_FLOOR = 0.01
# A level shift distorts two differences between yearly means, so their median needs at least five.
_MIN_YEARLY_STEPS = 5
# The median absolute difference between two normally distributed values, in standard deviations.
_MEDIAN_STEP = 0.9539


def find_jumps(
    series: dict, neighbours: Iterable[dict]
) -> tuple[list[dict], np.ndarray]:
    """Return the level shifts (jumps) in a series and the number of usable neighbours per month.

    Each jump has a start ``month``, ``shift``, ``score`` and neighbour count (``witnesses``).

    A series has ascending ``years`` and twelve ``temperatures`` per year, NaN where missing.
    Each neighbour also has its previously detected ``jumps``. The highest-scoring jump is removed
    first and the test is repeated, so that a large jump does not mask a smaller one.
    """
    months, values = _adjusted_readings(**series)
    references = np.stack(
        [
            _align_to_months(months, *_adjusted_readings(**neighbour))
            for neighbour in neighbours
        ]
    )
    is_candidate = np.ones(len(months), dtype=bool)
    jumps = []
    while True:
        differences = _deseasonalize(months, values - references)
        scores, is_usable = _consensus_scores(*_split_scores(differences))
        split = int(np.argmax(np.where(is_candidate, scores, 0.0)))
        if not is_candidate[split] or scores[split] < MIN_SCORE:
            neighbour_counts = np.zeros(len(series["temperatures"]), np.int32)
            neighbour_counts[~np.isnan(series["temperatures"])] = is_usable.sum(axis=0)
            return sorted(jumps, key=lambda jump: jump["month"]), neighbour_counts
        is_candidate[max(split - MIN_OVERLAP, 0) : split + MIN_OVERLAP] = False
        usable_diffs = differences[is_usable[:, split]]
        shift = _shift(usable_diffs, split)
        if abs(shift) < MIN_SHIFT:
            continue
        target_share = _shift(_deseasonalize(months, values[None]), split) / shift
        if len(usable_diffs) == 1 and target_share < MIN_OWN_SHARE:
            references[is_usable[:, split], :split] -= shift
        else:
            values[:split] += shift
            month = int(months[split])
            score = float(scores[split])
            jumps.append(
                {
                    "month": month,
                    "shift": shift,
                    "score": score,
                    "witnesses": len(usable_diffs),
                }
            )


def _adjusted_readings(years, temperatures, jumps=None):
    """Return the month indexes and values of non-missing readings, adjusted for known jumps."""
    values = np.asarray(temperatures, dtype=float)
    is_observed = ~np.isnan(values)
    months = np.add.outer(np.asarray(years) * 12, np.arange(12)).ravel()[is_observed]
    values = values[is_observed]
    for jump in () if jumps is None else jumps:
        values[months < jump["month"]] += jump["shift"]
    return months, values


def _align_to_months(months, neighbour_months, neighbour_values):
    """Reindex a neighbour's values to the given months, filling gaps with NaN."""
    indexes = np.minimum(
        np.searchsorted(neighbour_months, months), len(neighbour_months) - 1
    )
    return np.where(
        neighbour_months[indexes] == months, neighbour_values[indexes], np.nan
    )


def _nanmedian(values):
    """Return last-axis medians, ignoring NaN. Much faster than ``nanmedian`` on small arrays."""
    sorted_values = np.sort(values, axis=-1)
    count = np.count_nonzero(~np.isnan(sorted_values), axis=-1, keepdims=True)
    middle_indexes = np.concatenate(
        [np.maximum(count - 1, 0) // 2, count // 2], axis=-1
    )
    return np.take_along_axis(sorted_values, middle_indexes, axis=-1).mean(axis=-1)


def _shift(rows, split: int) -> float:
    """Return the median level shift across rows at index ``split``."""
    before = rows[:, max(split - WINDOW, 0) : split]
    after = rows[:, split : split + WINDOW]
    return float(np.median(_nanmedian(after) - _nanmedian(before)))


def _deseasonalize(months, rows):
    """Subtract each row's median for each calendar month."""
    month_idx = months % 12
    year_idx = months // 12 - months[0] // 12
    by_month = np.full((len(rows), 12, year_idx[-1] + 1), np.nan)
    by_month[:, month_idx, year_idx] = rows
    return rows - _nanmedian(by_month)[:, month_idx]


def _split_scores(differences):
    """Return each pair's mean shift per split, in standard errors or NaN, and its noise level."""
    # Month-to-month differences estimate the noise without being inflated by a level shift.
    median_abs_diff = _nanmedian(np.abs(np.diff(differences)))[:, None]
    noise = np.maximum(median_abs_diff / _MEDIAN_STEP, _NOISE_FLOOR)
    clipped = np.clip(differences / noise, -_CLIP_DEVIATIONS, _CLIP_DEVIATIONS)

    def window_sums(values):
        cumsum = np.pad(np.cumsum(values, axis=1), ((0, 0), (1, 0)))
        split = np.arange(values.shape[1])
        start = np.maximum(split - WINDOW, 0)
        end = np.minimum(split + WINDOW, len(split))
        return cumsum[:, split] - cumsum[:, start], cumsum[:, end] - cumsum[:, split]

    sum_before, sum_after = window_sums(np.nan_to_num(clipped))
    n_before, n_after = (
        np.where(n < MIN_OVERLAP, np.nan, n) for n in window_sums(~np.isnan(clipped))
    )
    scores = (sum_after / n_after - sum_before / n_before) / np.sqrt(
        1 / n_before + 1 / n_after
    )
    inflation = _variance_inflation(clipped)
    return scores / inflation, noise * inflation


def _variance_inflation(rows):
    """Estimate the spread of each row's yearly means relative to independent unit-variance months.

    Differences between distant stations can persist for whole years. This autocorrelation must
    not be mistaken for a level shift.
    """
    by_year = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 12)), constant_values=np.nan)
    by_year = by_year.reshape(len(rows), -1, 12)
    n_months = np.count_nonzero(~np.isnan(by_year), axis=2)
    diffs = np.abs(
        np.diff(np.nansum(by_year, axis=2) / np.where(n_months < 9, np.nan, n_months))
    )
    has_enough_years = np.count_nonzero(~np.isnan(diffs), axis=1) >= _MIN_YEARLY_STEPS
    return np.where(
        has_enough_years, np.fmax(_nanmedian(diffs) * 12**0.5 / _MEDIAN_STEP, 1), 1
    )[:, None]


def _consensus_scores(scores, noise):
    """Return, per split, the score most pairs reach in one direction and a mask of usable pairs."""
    min_noise = np.where(np.isnan(scores), np.inf, noise).min(axis=0)
    scores = np.where(noise <= MAX_NOISE_RATIO * min_noise, scores, np.nan)
    is_usable = ~np.isnan(scores)
    usable_count = is_usable.sum(axis=0)
    majority_idx = usable_count // 2
    splits = np.arange(scores.shape[1])
    upward, downward = (
        -np.sort(sign * scores, axis=0)[majority_idx, splits] for sign in (-1, 1)
    )
    return np.where(usable_count > 0, np.fmax(upward, downward), 0.0), is_usable
