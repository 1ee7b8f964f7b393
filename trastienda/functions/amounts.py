"""Decimal-exact arithmetic on amounts stored as doubles.

With plain doubles, 3 * 0.1 - 0.3 is slightly positive and sums depend on row order; either can
change a threshold check or a ranking. Casting every row to a wide decimal fixes this, but costs
several times as much as the scan itself. These expressions instead scale amounts to integer
millionths (micros) and sum those as decimals. For amounts with up to six decimal places, results
match decimal arithmetic regardless of row order or the size of the total. Individual amounts that
have more decimal places or are very large fall back to double precision.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

Amount = Column | str | float

_MILLION = 1e6
_FLOAT_TOLERANCE = 1e-15
# Larger amounts would overflow a 64-bit integer when scaled to micros.
_MAX_EXACT_AMOUNT = 9e12


def split_amount(amount: Amount) -> tuple[Column, Column]:
    """Split `amount` into rounded micros and a remainder (0 for up to six decimal places)."""
    amount = _to_column(amount)
    micros = F.when(
        F.abs(amount) < _MAX_EXACT_AMOUNT, F.rint(amount * _MILLION)
    ).otherwise(0.0)
    return micros.cast("bigint").cast("decimal(20)"), amount - micros / _MILLION


def combine_amount_parts(micros: Amount, remainder: Amount) -> Column:
    """Combine summed micros and remainders into one amount; return 0 if either is null."""
    exact_part = (_to_column(micros) * F.lit(Decimal("0.000001"))).cast("double")
    return F.coalesce(exact_part + _to_column(remainder), F.lit(0.0))


def exact_sum(amount: Amount, weight: str | None = None) -> Column:
    """Sum `amount`, optionally weighted by `weight`; return 0 for empty or all-null input."""
    parts = split_amount(amount)
    return combine_amount_parts(
        *(F.sum(part * F.col(weight) if weight else part) for part in parts)
    )


def exact_sum_over(amount: Amount, window: WindowSpec) -> Column:
    """Compute `exact_sum` over a window."""
    return combine_amount_parts(
        *(F.sum(part).over(window) for part in split_amount(amount))
    )


def exact_multiply(left: Amount, right: Amount) -> Column:
    """Multiply two amounts, matching decimal arithmetic."""
    product = _to_column(left) * _to_column(right)
    return _round_within_tolerance(product, F.abs(product))


def exact_add(left: Amount, right: Amount) -> Column:
    """Add two amounts, matching decimal arithmetic."""
    left, right = _to_column(left), _to_column(right)
    return _round_within_tolerance(left + right, F.abs(left) + F.abs(right))


def exact_subtract(left: Amount, right: Amount) -> Column:
    """Subtract `right` from `left`, matching decimal arithmetic."""
    return exact_add(left, -_to_column(right))


def to_cents(amount: Amount) -> Column:
    """Round `amount` to two decimal places using half-up rounding."""
    return F.round(_to_column(amount), 2)


def safe_ratio(numerator: Amount, denominator: Amount) -> Column:
    """Return `numerator / denominator` if the denominator is positive, otherwise 0."""
    denominator = _to_column(denominator)
    return F.when(denominator > 0, _to_column(numerator) / denominator).otherwise(0.0)


def _round_within_tolerance(result: Column, magnitude: Column) -> Column:
    """Round to six decimal places if within float tolerance. Adding 0 normalises -0.0 to 0.0."""
    rounded = F.rint(result * _MILLION) / _MILLION
    is_within_tolerance = F.abs(result - rounded) <= magnitude * _FLOAT_TOLERANCE
    return F.when(is_within_tolerance, rounded).otherwise(result) + 0.0


def _to_column(amount: Amount) -> Column:
    return F.col(amount) if isinstance(amount, str) else F.lit(amount)
