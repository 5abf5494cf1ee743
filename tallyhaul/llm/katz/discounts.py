"""Good-Turing discounting as formulated by Katz (1987)."""

from collections.abc import Sequence

import numpy as np

# Counts above this are considered reliable.
MAX_DISCOUNTED_COUNT = 5

# Fixed discount for reliable counts. Without it, a context with only reliable counts would reserve
# no mass for unseen words, and any text containing one would have zero probability.
RESERVED_MASS = 0.01

# Good-Turing estimates require counts of counts that decay faster than 1 / r.
MAX_SLOPE = -1.1

SMOOTHING_STEPS = 20

_COUNTS = np.arange(1, MAX_DISCOUNTED_COUNT + 2)


def count_losses(spectrum: Sequence[int]) -> list[float]:
    """Return the discount amounts for counts 0, 1, 2, ...; the last applies to all higher counts.

    `spectrum[r]` is the number of n-grams seen r times, up to `MAX_DISCOUNTED_COUNT` + 1. The total
    mass removed from the discounted counts equals the number of singletons. An irregular spectrum
    is first interpolated towards its fitted power law (Gale and Sampson, 1995), just enough that
    the discount fractions lie in (0, 1) and decrease as the count grows. The power law itself
    always satisfies this.
    """
    observed = np.array(spectrum[1:], float)
    fitted = _fit_power_law(observed)
    for weight in np.linspace(0, 1, SMOOTHING_STEPS + 1):
        discount_fractions = _good_turing_discounts(
            (1 - weight) * observed + weight * fitted
        )
        if np.all(np.diff([1, *discount_fractions, 0]) < 0):
            break
    return [0.0, *(discount_fractions * _COUNTS[:-1]).tolist(), RESERVED_MASS]


def _fit_power_law(observed: np.ndarray) -> np.ndarray:
    """Fit a power law to the counts of counts by frequency-weighted regression in log-log space."""
    smoothed = observed + 0.5
    slope, _ = np.polyfit(np.log(_COUNTS), np.log(smoothed), 1, w=np.sqrt(smoothed))
    power_law = _COUNTS ** min(slope, MAX_SLOPE)
    return power_law * smoothed.sum() / power_law.sum()


def _good_turing_discounts(spectrum: np.ndarray) -> np.ndarray:
    masses = _COUNTS * spectrum
    if not masses.all() or masses[-1] >= masses[0]:
        return np.zeros(MAX_DISCOUNTED_COUNT)
    return (1 - masses[1:] / masses[:-1]) / (1 - masses[-1] / masses[0])


def lost(counts: np.ndarray, discounts: Sequence[float]) -> np.ndarray:
    """Look up the discount amount for each count."""
    return np.take(discounts, counts, mode="clip")


def apply_discounts(counts: np.ndarray, discounts: Sequence[float]) -> np.ndarray:
    """Subtract the corresponding discount amount from each count."""
    return counts - lost(counts, discounts)
