"""The minimum number of independent hash collisions required to verify a candidate pair."""

import math
from itertools import accumulate


def collision_threshold(
    num_hashes: int, probability: float, max_miss_rate: float
) -> int:
    """Return the highest threshold whose false negative rate is at most ``max_miss_rate``.

    Each hash collides with the given ``probability``, so a pair's collision count is binomial.
    """
    pmf = (
        math.comb(num_hashes, k)
        * probability**k
        * (1 - probability) ** (num_hashes - k)
        for k in range(num_hashes)
    )
    return sum(cdf <= max_miss_rate for cdf in accumulate(pmf))
