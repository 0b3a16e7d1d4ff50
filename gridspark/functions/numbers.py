"""Finiteness checks, rounding, and order-independent sums."""

from collections.abc import Callable
from functools import reduce
from operator import and_, mul

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point scale: prices and demand are rounded to this many decimal places.
_DECIMALS = 5
# Below this magnitude, doubles convert to fixed point by multiplication, far faster than a cast.
_FAST_PATH_LIMIT = 1e9
# Maximum precision of a single term in a sum, out of the 38 digits a decimal supports.
_TERM_DIGITS = 34


def finite_sql(value: str) -> str:
    """Build a SQL predicate that excludes null, NaN and infinity. Supports Parquet pushdown."""
    return f"({value} IS NOT NULL AND {value} > double('-inf') AND {value} < double('inf'))"


def is_finite(*values: Column) -> Column:
    """Check that no value is null, NaN or infinite. The result is never null."""
    return reduce(
        and_, (value.isNotNull() & (F.abs(value) < float("inf")) for value in values)
    )


def finite_sum(value: Column) -> Column:
    """Sum the finite values, returning null if there are none."""
    return F.sum(F.when(is_finite(value), value))


def round_half_away(value: Column, places: int = 2) -> Column:
    """Round the binary floating-point value, with ties away from zero.

    Spark's `round(x, 2)` rounds the decimal representation instead. It rounds 1.005, stored as
    1.00499..., to 1.01, whereas this function returns 1.0 like most databases.
    """
    return _round_scaled(value, places, F.round)


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round the binary floating-point value, with ties to even: 0.125 becomes 0.12."""
    return _round_scaled(value, places, F.rint)


def _round_scaled(
    value: Column, places: int, round_fn: Callable[[Column], Column]
) -> Column:
    scale = 10.0**places
    # Scaling would overflow the largest doubles. Adding zero normalizes -0.0 to 0.0.
    return F.when(
        F.abs(value) < 1e300, round_fn(value * scale) / scale + 0.0
    ).otherwise(value)


def exact_sum(value: Column, weight: Column | None = None) -> Column:
    """Sum a finite, optionally weighted measure exactly, with inputs rounded to five decimals.

    A floating-point sum depends on partitioning, which can change a rounded total by a cent
    between runs. Fixed-point integers are summed as high-precision decimals instead, and overflow
    raises an error. Only values of at least 1e29 and products of at least 1e24 do not fit. These
    are summed as doubles in descending order of magnitude, so the result stays deterministic.
    """
    factors = [value] if weight is None else [value, weight]
    scale = _DECIMALS * len(factors)
    magnitude = reduce(mul, (F.abs(factor) + 1 for factor in factors))
    fits_decimal = magnitude < 10.0 ** (_TERM_DIGITS - scale)
    scaled_sum = F.sum(
        F.when(fits_decimal, reduce(mul, map(_to_fixed_point, factors))).otherwise(0)
    )
    # Decimal division would lose precision here. Parsing rounds once, to the nearest double.
    exact_total = F.concat(scaled_sum.cast("string"), F.lit(f"E-{scale}")).cast(
        "double"
    )

    product = reduce(mul, factors)
    oversized_term = F.when(
        ~fits_decimal, F.struct(F.abs(product), product.alias("term"))
    )
    sorted_terms = F.sort_array(F.collect_list(oversized_term), asc=False)["term"]
    return (
        F.aggregate(sorted_terms, F.lit(0.0), lambda acc, term: acc + term)
        + exact_total
    )


def _to_fixed_point(value: Column) -> Column:
    decimal_type = f"decimal({_TERM_DIGITS},0)"
    scaled_long = (value * 10**_DECIMALS + F.signum(value) * 0.5).try_cast("long")
    decimal_str = value.try_cast(f"decimal({_TERM_DIGITS},{_DECIMALS})").cast("string")
    return F.when(
        F.abs(value) < _FAST_PATH_LIMIT, scaled_long.cast(decimal_type)
    ).otherwise(F.replace(decimal_str, F.lit(".")).cast(decimal_type))


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return F.try_divide(part.cast("double") * 100, total)
