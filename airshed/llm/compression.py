"""Compute length-dependent minimum compression ratio thresholds from a corpus.

Fixed thresholds must accept every kind of prose, so they miss lists and symbol runs that are clearly repetitive
compared with corpus texts of similar length. The modified z-score (Iglewicz and Hoaglin, 1993) detects these outliers.

Texts are binned by length (half an octave per bin) and script width (bytes per character). Each bin is split into
narrow, equally weighted length slices. Duplicates have about the same length, so they cannot dominate a bin no matter
how many there are. Only a histogram is shuffled, and its size is independent of the corpus size.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    floor,
    greatest,
    length,
    log2,
    octet_length,
    sqrt,
    when,
)

# A text has fewer than 2^31 bytes and at most four bytes per character, so there are at most 248 bins.
_LENGTH_BINS_PER_OCTAVE = 2
_SLICES_PER_LENGTH_BIN = 16
_RATIO_DIGITS = 3

# The median-to-quartile distance of a normal distribution in standard deviations, and the relative
# standard error of that distance multiplied by the square root of the sample size.
_QUARTILE_Z_SCORE = 0.6745
_QUARTILE_ERROR = 1.79


@dataclass(frozen=True)
class RatioThresholds:
    """Minimum ratio at each bin's midpoint, keyed by (width, bin number). Missing bins have no threshold."""

    by_class: Mapping[tuple[int, int], float] = field(default_factory=dict)

    def at(self, n_bytes: int, n_chars: int) -> float:
        """Return the threshold for a text of this length, interpolated between the two nearest bins."""
        if not n_chars:
            return 0.0
        width = round(n_bytes / n_chars)
        lower_bin, fraction = divmod(
            _LENGTH_BINS_PER_OCTAVE * math.log2(n_bytes) - 0.5, 1
        )
        lower, upper = (
            self.by_class.get((width, int(lower_bin) + offset), 0.0)
            for offset in (0, 1)
        )
        return lower + fraction * (upper - lower)


def compute_ratio_thresholds(
    texts: DataFrame, deviations: float = 3.5, min_margin: float = 0.05
) -> RatioThresholds:
    """Set each `text` bin's threshold `deviations` robust standard deviations below its median `compression_ratio`.

    The deviation is estimated above the median, where repetitive texts cannot inflate it, and is increased by two
    standard errors. The threshold is below the median by at least the fraction `min_margin`, and is lowered further by
    the fraction of empty slices, so sparse bins reject nothing. Null and empty texts are ignored, and an empty
    DataFrame produces no thresholds.
    """
    n_bytes = octet_length("text")
    binned_df = texts.filter(col("text") != "").select(
        bround(n_bytes / length("text")).cast("int").alias("width"),
        floor(log2(n_bytes) * _LENGTH_BINS_PER_OCTAVE * _SLICES_PER_LENGTH_BIN).alias(
            "slice"
        ),
        F.round("compression_ratio", _RATIO_DIGITS).alias("ratio"),
    )
    weight = col("count") / F.sum("count").over(Window.partitionBy("width", "slice"))
    # Round so that floating-point summation order cannot affect ties.
    cumulative_weight = F.round(
        F.sum("vote").over(Window.partitionBy("width", "number").orderBy("ratio")), 9
    )
    histogram_df = (
        binned_df.groupBy(binned_df.columns)
        .count()
        .withColumns(
            {"number": floor(col("slice") / _SLICES_PER_LENGTH_BIN), "vote": weight}
        )
        .withColumn("votes_so_far", cumulative_weight)
        .withColumn(
            "slices", F.max("votes_so_far").over(Window.partitionBy("width", "number"))
        )
    )

    def weighted_quantile(q: float) -> Column:
        return F.min(when(col("votes_so_far") >= q * col("slices"), col("ratio")))

    median = weighted_quantile(0.5)
    stddev = (
        (weighted_quantile(0.75) - median)
        / _QUARTILE_Z_SCORE
        * (1 + 2 * _QUARTILE_ERROR / sqrt(count("*")))
    )
    margin = greatest(deviations * stddev, min_margin * median)
    threshold = median * col("slices") / _SLICES_PER_LENGTH_BIN - margin
    bins = (
        histogram_df.groupBy("width", "number", "slices")
        .agg(threshold.alias("floor"))
        .collect()
    )
    return RatioThresholds({(row.width, row.number): row.floor for row in bins})
