"""Exact arithmetic on monetary amounts stored as doubles.

Floating-point sums depend on row order, so a total near a rounding boundary could change from run
to run. Casting every row to a decimal fixes that, but at several times the cost of the scan.
Instead, each amount is split into whole cents, which doubles sum exactly up to 90 trillion per
group, and a remainder that is zero for ordinary prices. For amounts of up to nine decimal places
the result is the double nearest to the decimal sum, at a cost of a few machine instructions per
row. Finer remainders, and amounts too large for cent precision, are summed as plain doubles.

Amounts are passed as SQL expression strings, usually a column name, so that catalog views and
DataFrame code share one definition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published number formats: 1,234,567 and 3.40M. Both round half away from zero.
WHOLE_AMOUNT_FORMAT = "%,.0f"
MILLIONS_FORMAT = "%.2fM"

CENT_FRACTION_TYPE = "decimal(37, 36)"
# At or above this magnitude, a double no longer has reliable cent precision.
_MAX_CENT_PRECISION_AMOUNT = "1e13"


def _whole_cents_sql(amount: str) -> str:
    return (
        f"if(abs({amount}) < {_MAX_CENT_PRECISION_AMOUNT}, rint(({amount}) * 100), 0)"
    )


def _remainder_sql(amount: str) -> str:
    return f"(({amount}) - {_whole_cents_sql(amount)} / 100)"


def _is_decimal_sql(amount: str) -> str:
    return f"(abs({amount}) < {_MAX_CENT_PRECISION_AMOUNT} AND rint(({amount}) * 1e9) / 1e9 = ({amount}))"


def _combine_parts_sql(
    whole_cents: str, remainder: str, is_decimal: str, divisor: str = "1"
) -> str:
    """Combine cents and remainder, rounding off floating-point error if all terms were decimals."""
    exact = f"({whole_cents} + rint(({remainder}) * 1e9) / 1e7) / {divisor} / 100"
    return f"if({is_decimal}, {exact}, (({whole_cents}) / 100 + ({remainder})) / {divisor})"


def _sum_parts_sql(amount: str, over_clause: str = "") -> tuple[str, str, str]:
    return (
        f"sum({_whole_cents_sql(amount)}){over_clause}",
        f"sum({_remainder_sql(amount)}){over_clause}",
        f"min({_is_decimal_sql(amount)}){over_clause}",
    )


def sum_sql(amount: str, over: str | None = None) -> str:
    """Return SQL for the exact sum, or null if there are no values. ``over`` is a window spec."""
    return _combine_parts_sql(
        *_sum_parts_sql(amount, "" if over is None else f" OVER ({over})")
    )


def mean_sql(amount: str) -> str:
    """Return SQL for the mean of the non-null amounts, computed from their exact sum."""
    return _combine_parts_sql(
        *_sum_parts_sql(amount), divisor=f"greatest(count({amount}), 1)"
    )


def difference_sql(amount: str, *deductions: str) -> str:
    """Return SQL for the exact value of ``amount`` minus ``deductions``; null if any is null."""
    terms = (amount, *deductions)
    return _combine_parts_sql(
        " - ".join(map(_whole_cents_sql, terms)),
        " - ".join(map(_remainder_sql, terms)),
        " AND ".join(map(_is_decimal_sql, terms)),
    )


def is_whole_cents(amount: str) -> Column:
    """Check that an amount is in whole cents, so a stored sum can add or subtract it exactly."""
    return F.expr(f"{_remainder_sql(amount)} = 0")


def growth_rate_sql(amount: str, previous: str) -> str:
    """Return SQL for the relative change from ``previous``; null if it is 0 or either is null."""
    return f"try_divide({difference_sql(amount, previous)}, {previous})"


def format_whole_amount_sql(amount: str) -> str:
    """Return SQL to format an amount as a whole number with thousands separators; empty if null."""
    return f"if({amount} IS NULL, '', format_string('{WHOLE_AMOUNT_FORMAT}', {amount}))"


def format_millions_sql(amount: str) -> str:
    """Return SQL to format an amount in millions, preserving nulls."""
    return f"if({amount} IS NULL, NULL, format_string('{MILLIONS_FORMAT}', {amount} / 1e6))"


def money_sum(amount: str, over: str | None = None) -> Column:
    """Return :func:`sum_sql` as a Column."""
    return F.expr(sum_sql(amount, over))


def money_sum_or_zero(amount: str) -> Column:
    """Return the exact sum, or zero if there are no values."""
    return F.coalesce(money_sum(amount), F.lit(0.0))


def money_mean(amount: str) -> Column:
    """Return :func:`mean_sql` as a Column."""
    return F.expr(mean_sql(amount))


def money_difference(amount: str, *deductions: str) -> Column:
    """Return :func:`difference_sql` as a Column."""
    return F.expr(difference_sql(amount, *deductions))


def growth_rate(amount: str, previous: str) -> Column:
    """Return :func:`growth_rate_sql` as a Column."""
    return F.expr(growth_rate_sql(amount, previous))


def cent_fraction_sql(quantity: str, unit_price: str) -> str:
    """Return SQL for the signed sub-cent part of quantity times price, as ``CENT_FRACTION_TYPE``.

    No single decimal type can hold all digits of both factors, so their unscaled values are
    multiplied as integers and the sub-cent digits are taken from the end of the result.
    """

    def unscaled_sql(factor: str) -> str:
        return f"try_cast(replace({mantissa_sql(factor)}, '.') AS decimal(18, 0))"

    def scale_sql(factor: str) -> str:
        exponent = f"substring_index(substring_index(string({factor}) || 'E0', 'E', 2), 'E', -1)"
        return f"length(substring_index({mantissa_sql(factor)}, '.', -1)) - int({exponent})"

    def mantissa_sql(factor: str) -> str:
        return f"substring_index(string(abs({factor})), 'E', 1)"

    product = f"string({unscaled_sql(quantity)} * {unscaled_sql(unit_price)})"
    sub_cent_digits = f"reverse(rpad(reverse({product}), {scale_sql(quantity)} + {scale_sql(unit_price)} - 2, '0'))"
    sign = f"if({quantity} * {unit_price} < 0, '-', '')"
    return f"CAST(concat({sign}, '0.', {sub_cent_digits}, '0') AS {CENT_FRACTION_TYPE})"


def round_to_cents_sql(approx_amount: str, cent_fraction: str) -> str:
    """Return SQL to round an amount to cents using half-even (banker's) rounding.

    Floating-point error only matters near half a cent, so the slow but exact ``cent_fraction`` is
    evaluated only for those rows, to decide the rounding direction. Adding zero normalizes negative
    zero.
    """
    cents = f"(({approx_amount}) * 100)"
    adjusted_cents = (
        f"rint({cents} - 0.5D) + 0.5D + sign(pmod({cent_fraction}, 1) - 0.5) / 4"
    )
    rounded = f"rint(if(abs({cents} - rint({cents})) > 0.499, {adjusted_cents}, {cents})) / 100"
    return f"(if(abs({approx_amount}) < {_MAX_CENT_PRECISION_AMOUNT}, {rounded}, {approx_amount}) + 0D)"


def line_total_sql(quantity: str, unit_price: str) -> str:
    """Return SQL for quantity times price, rounded half-even to cents: 2.665 becomes 2.66."""
    return round_to_cents_sql(
        f"{quantity} * {unit_price}", cent_fraction_sql(quantity, unit_price)
    )
