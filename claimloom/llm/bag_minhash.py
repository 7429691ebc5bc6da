"""BagMinHash signatures (Ertl, 2018) for bags (multisets) weighted by element count.

Weights are discretised into levels 1, 2, 3, ..., and an element of weight ``w`` has a unit-rate
Poisson process for each level up to ``w``. Each point is assigned to a random signature component,
which stores the minimum arrival time. The probability that two bags match in a component is then
exactly their weighted Jaccard similarity.

Rather than being simulated individually, levels are grouped into the branches (0, 1], (1, 2],
(2, 4], (4, 8], ... Each branch is a single process whose rate is the sum of its levels' rates.
Random bits assign each point to one level, and the point is accepted if that level does not exceed
the weight, so the cost is logarithmic in the weight. A process terminates once its time exceeds
every component of its signature.
"""

import numpy as np

from claimloom.llm.batches import concat_ranges
from claimloom.llm.words import GOLDEN_GAMMA, Bags, mix64, offsets_to_list_indices

# Use integer ticks so that arrival times do not depend on how the steps are batched.
_TICKS_PER_UNIT = 2.0**44
_MAX_TICKS = np.iinfo(np.int64).max


def compute_signatures(bags: Bags, size: int, seed: int = 0) -> np.ndarray:
    """Return a signature matrix with one row of ``size`` components per bag."""
    num_branches = np.frexp(bags.counts - 1)[1] + 1
    element_idx = np.repeat(np.arange(len(num_branches)), num_branches)
    branch_idx = concat_ranges(0, num_branches)
    lower_bounds = (1 << branch_idx) >> 1
    num_levels = np.maximum(lower_bounds, 1)
    residual_weights = bags.counts[element_idx] - lower_bounds
    bag_idx = offsets_to_list_indices(bags.offsets)[element_idx]
    branch_seeds = mix64(
        np.arange(1, 66, dtype=np.uint64) * GOLDEN_GAMMA + np.uint64(seed % 2**64)
    )
    rng_state = mix64(bags.elements[element_idx] ^ branch_seeds[branch_idx])
    last_times = np.zeros(len(rng_state), np.int64)

    signatures = np.full((len(bags.offsets) - 1, size), _MAX_TICKS)
    num_steps = 1.0
    while len(rng_state):
        step_states = (
            rng_state
            + GOLDEN_GAMMA * np.arange(1, int(num_steps) + 1, dtype=np.uint64)[:, None]
        )
        draws = mix64(step_states)
        uniform = ((draws >> np.uint64(20)).view(np.int64) + 0.5) * 2.0**-44
        intervals = (np.log(uniform) * (-_TICKS_PER_UNIT / num_levels)).astype(np.int64)
        times = last_times + (
            intervals if len(intervals) == 1 else np.cumsum(intervals, axis=0)
        )
        last_times = times[-1].copy()

        partial_idx = np.flatnonzero(residual_weights < num_levels)
        level = mix64(draws[:, partial_idx]).view(np.int64) & (
            num_levels[partial_idx] - 1
        )
        times[:, partial_idx] = np.where(
            level < residual_weights[partial_idx], times[:, partial_idx], _MAX_TICKS
        )
        component_idx = (draws.view(np.int64) & (2**20 - 1)) * size >> 20
        np.minimum.at(
            signatures.reshape(-1),
            (bag_idx * size + component_idx).ravel(),
            times.ravel(),
        )

        active = np.flatnonzero(last_times < signatures.max(axis=1)[bag_idx])
        rng_state = step_states[-1, active]
        last_times = last_times[active]
        bag_idx = bag_idx[active]
        num_levels = num_levels[active]
        residual_weights = residual_weights[active]
        num_steps *= 1.3
    return signatures


def compute_band_keys(
    bags: Bags, num_bands: int, rows_per_band: int, seed: int = 0
) -> np.ndarray:
    """Return one LSH key per band for each bag. Different bands never share keys."""
    bands = (
        compute_signatures(bags, num_bands * rows_per_band, seed)
        .view(np.uint64)
        .reshape(-1, num_bands, rows_per_band)
    )
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(rows_per_band):
        keys = mix64(keys + bands[:, :, row])
    return keys
