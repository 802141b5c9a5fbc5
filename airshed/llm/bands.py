"""Band collision probability for MinHash locality-sensitive hashing (LSH)."""

import math


def required_band_count(
    similarity: float, rows_per_band: int, miss_probability: float
) -> int:
    """Return the number of bands needed for a false-negative rate of at most `miss_probability` at this similarity."""
    collision_probability = similarity**rows_per_band
    return (
        1
        if collision_probability >= 1
        else math.ceil(math.log(miss_probability) / math.log1p(-collision_probability))
    )
