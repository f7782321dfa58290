"""Numeric column expressions: rounding rules, capped values, guarded ratios
and text-to-number parsing.

Two rounding rules occur in the jobs and they differ on negative ties:

* ``round_half_up``   floor(x * 10^d + 0.5) / 10^d, so -2.5 becomes -2;
* ``round_half_away`` SQL ``ROUND``, so -2.5 becomes -3.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonscope.functions._cols import as_col

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Thousands separators are not numbers.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def round_half_up(c, digits: int = 0) -> Column:
    """Halves towards positive infinity, as ``Math.round``: -2.5 gives -2.

    Returns a double; NULL stays NULL.
    """
    x = as_col(c).cast("double")
    if digits == 0:
        return F.floor(x + F.lit(0.5)).cast("double")
    scale = float(10**digits)
    return F.floor(x * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def exact_mean(c, scale: int = 12) -> Column:
    """Mean of the values' decimal forms (``scale`` places), as a decimal.

    Decimal sums are exact, so the mean does not depend on the order in which
    rows are added up, and rounding it afterwards treats ties the same under
    any partitioning.  A double value is taken at its shortest decimal form.
    """
    return F.avg(as_col(c).try_cast(f"decimal(30,{scale})"))


def round_mean_half_up(c) -> Column:
    """``floor(mean + 0.5)`` of the exact decimal mean, as a long; NULL if no values.

    If a value is too large for the decimal form, the mean of the doubles is used.
    """
    x = as_col(c)
    fits = F.count(x) == F.count(x.try_cast("decimal(30,12)"))
    exact = F.floor(exact_mean(c) + F.lit(Decimal("0.5"))).cast("long")
    return F.when(fits, exact).otherwise(F.floor(F.avg(x.cast("double")) + F.lit(0.5)).try_cast("long"))


def round_half_away(c, digits: int = 0) -> Column:
    """SQL rounding, halves away from zero: -2.5 gives -3."""
    return F.round(as_col(c), digits)


def cap_value(c, cap: float) -> Column:
    """Lower values above ``cap`` to ``cap``; no lower limit, NULL stays NULL.

    Not ``least``, which would turn NULL into the cap.
    """
    x = as_col(c)
    return F.when(x > F.lit(cap), F.lit(float(cap))).otherwise(x)


def replace_non_positive(c, fill: float = 1.0) -> Column:
    """Zero and negative values become ``fill``; 0.5 stays 0.5, NULL stays NULL."""
    x = as_col(c)
    return F.when(x <= F.lit(0), F.lit(float(fill))).otherwise(x)


def safe_ratio(num, den) -> Column:
    """``num / den``; exactly 1 when ``den`` is 0; NULL when either side is NULL."""
    n, d = as_col(num), as_col(den)
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d == F.lit(0), F.lit(1.0))
        .otherwise(n / d)
    )


def null_if_zero_ratio(num, den) -> Column:
    """``num / den``, NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(as_col(num).cast("double"), as_col(den).cast("double"))


def scale_exact(c, factor: str | Decimal, scale: int = 10) -> Column:
    """``c * factor`` in exact decimal arithmetic, converted to double last.

    A double input is taken at its shortest decimal form, so 3 * 1.2 gives 3.6
    rather than 3.5999999999999996.
    """
    x = as_col(c)
    dec = x if scale is None else x.cast(f"decimal(28,{scale})")
    return (dec * F.lit(Decimal(str(factor)))).cast("double")


def trim_space(c) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def is_decimal_text(c) -> Column:
    """True when the (already trimmed) text is a decimal number."""
    return F.coalesce(as_col(c).rlike(DECIMAL_NUMBER), F.lit(False))


def parse_quantity_text(c) -> Column:
    """Text quantity to double: trimmed; empty or NULL gives NULL; a decimal
    number gives its value; anything else gives NULL too (see
    ``is_unparseable_quantity`` to tell the two NULLs apart)."""
    t = trim_space(c)
    return F.when(is_decimal_text(t), t.try_cast("double"))


def is_unparseable_quantity(c) -> Column:
    """True for text that is neither blank, NULL nor a decimal number."""
    t = trim_space(c)
    return F.coalesce((t != F.lit("")) & ~is_decimal_text(t), F.lit(False))


def cast_measure(c, to: str = "double") -> Column:
    """Convert a measure between its source type (decimal, text) and ``to``."""
    return as_col(c).cast(to)


def decimal_units(c) -> Column:
    """The value's decimal form as a whole number of 1e-10 units.

    NULL for values of 1e14 and above, besides NULL itself.
    """
    exact = as_col(c).try_cast("decimal(24,10)")
    return (exact * F.lit(Decimal(10**10))).cast("decimal(24,0)")


def whole_hundredths(c) -> Column:
    """The value in hundredths as a long, if it is a whole number of them and
    below ten million either way; else NULL.  Billions of such values add up
    without overflow."""
    x = as_col(c)
    cents = F.rint(x * F.lit(100.0))
    return F.when((F.abs(x) < F.lit(1e7)) & (cents / F.lit(100.0) == x), cents.cast("long"))


def div_round_half_away(num, den) -> Column:
    """Whole ``num / den`` rounded half away from zero, exactly (longs or
    decimals without places in, long out)."""
    n, d = as_col(num), as_col(den)
    sign = (F.signum(n) * F.signum(d)).cast("long")
    return sign * F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
