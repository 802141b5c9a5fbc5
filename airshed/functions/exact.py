"""Deterministic sums and means whose rounding does not depend on row order.

Readings have one decimal place, so a daily mean often falls exactly on a rounding tie, and with doubles
the result would depend on partitioning. Instead, values are summed as fixed-point integers with six
decimal places. Null, NaN and magnitudes of 10^12 or more are skipped; ties round away from zero.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_SCALE = 10**6
_LIMB_BITS = 20


def _to_fixed_point_sql(col_name: str) -> str:
    # Fast path: nearly every value has at most six decimal places and can skip the expensive decimal cast.
    value = f"`{col_name}`"
    scaled = f"rint({value} * {_SCALE}D)"
    return (
        f"CASE WHEN abs({value}) < 1e9 AND {scaled} / {_SCALE}D = {value} THEN CAST({scaled} AS BIGINT) "
        f"ELSE CAST(try_cast({value} AS DECIMAL(18, 6)) * {_SCALE} AS BIGINT) END"
    )


def _fixed_point_sum_sql(col_name: str) -> str:
    # Three BIGINT sums over 20-bit limbs cost about as much as one DOUBLE sum, a fraction of a
    # DECIMAL sum, and cannot overflow below 8 * 10^12 rows per group.
    value = _to_fixed_point_sql(col_name)
    mask = 2**_LIMB_BITS - 1
    limbs = (
        f"{value} & {mask}",
        f"shiftright({value}, {_LIMB_BITS}) & {mask}",
        f"shiftright({value}, {2 * _LIMB_BITS})",
    )
    terms = (
        f"CAST(sum({limb}) AS DECIMAL(19, 0)) * {2 ** (_LIMB_BITS * limb_index)}BD"
        for limb_index, limb in enumerate(limbs)
    )
    return f"({' + '.join(terms)})"


def _summable_value_sql(col_name: str) -> str:
    return f"CASE WHEN abs(`{col_name}`) < 1e12 THEN `{col_name}` END"


def _round_to_double(decimal_sql: str, decimals: int) -> Column:
    return expr(f"CAST(round({decimal_sql}, {decimals}) AS DOUBLE)")


def rounded_sum(col_name: str, decimals: int) -> Column:
    """Aggregate a column to its exact sum and round the result."""
    return _round_to_double(f"{_fixed_point_sum_sql(col_name)} * 0.000001", decimals)


def rounded_mean(col_name: str, decimals: int) -> Column:
    """Aggregate a column to its exact mean and round the result. `decimals` must be at most five."""
    # Truncating the quotient to six decimal places never moves it across a rounding tie.
    mean = f"{_fixed_point_sum_sql(col_name)} div greatest(count({_summable_value_sql(col_name)}), 1)"
    return _round_to_double(f"({mean}) * 0.000001", decimals)


def rounded_max(col_name: str, decimals: int) -> Column:
    """Aggregate a column to its maximum and round the result."""
    return _round_to_double(
        f"CAST(max({_summable_value_sql(col_name)}) AS DECIMAL(18, 6))", decimals
    )


def rounded_min(col_name: str, decimals: int) -> Column:
    """Aggregate a column to its minimum and round the result."""
    return _round_to_double(
        f"CAST(min({_summable_value_sql(col_name)}) AS DECIMAL(18, 6))", decimals
    )
