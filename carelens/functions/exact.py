"""Exact decimal rounding for means and ratios.

Rounding a floating-point mean can land on the wrong side of a tie, and
rounding a decimal quotient first at Spark's working scale and then at the
target scale can round twice. These helpers keep numerators and
denominators as integers and round once, half away from zero, with integer
arithmetic, so results are the same on any engine and any partitioning.

A value at ``scale`` places is carried as its integer "units"
(``value * 10**scale``). Helpers return Spark SQL text for inputs given as
SQL text, so a plan builds a whole output column with one ``F.expr``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT = "DECIMAL(38,0)"


def ratio_units_sql(num: str, den: str, num_scale: int = 0, out_scale: int = 5,
                    fits_long: bool = False) -> str:
    """Units of ``round_half_away(num / 10**num_scale / den, out_scale)``.

    ``num`` is an integer count of ``10**-num_scale`` units and ``den`` a
    positive integer; NULL when ``den`` is NULL or not positive. With
    ``fits_long`` the caller guarantees ``2 * |num| * 10**(out_scale -
    num_scale) + den`` fits a BIGINT, and the exact BIGINT ``div`` is used;
    otherwise the arithmetic runs on ``DECIMAL(38,0)``.
    """
    if out_scale < num_scale:
        raise ValueError("out_scale must be at least num_scale")
    factor = 10 ** (out_scale - num_scale)
    if fits_long:
        n, d = f"CAST({num} AS BIGINT)", f"CAST({den} AS BIGINT)"
        magnitude = f"((abs({n}) * {2 * factor} + {d}) div ({d} * 2))"
    else:
        n, d = f"CAST({num} AS {INT})", f"CAST({den} AS {INT})"
        a, b = f"(abs({n}) * {2 * factor} + {d})", f"({d} * 2)"
        magnitude = f"CAST(({a} - {a} % {b}) / {b} AS {INT})"
    return f"CASE WHEN {d} > 0 THEN CASE WHEN {n} < 0 THEN -{magnitude} ELSE {magnitude} END END"


def units_of_sql(value: str, scale: int) -> str:
    """Integer units of a decimal value that has at most ``scale`` places."""
    return f"CAST(CAST({value} AS DECIMAL(38,{scale})) * {10 ** scale} AS {INT})"


def units_to_double_sql(units: str, scale: int) -> str:
    """The double nearest to ``units / 10**scale``.

    Both operands are exact doubles for units below 2**53, and IEEE division
    rounds correctly, so this equals parsing the decimal text.
    """
    return f"(CAST({units} AS DOUBLE) / {float(10 ** scale)!r}D)"


def units_to_decimal_sql(units: str, precision: int, scale: int) -> str:
    """``units / 10**scale`` as ``decimal(precision, scale)``, exactly."""
    return f"CAST(CAST({units} AS {INT}) / {10 ** scale} AS DECIMAL({precision},{scale}))"


def exact_mean_sql(value: str, scale: int = 0, out_scale: int = 5) -> str:
    """Aggregate: exact mean of a decimal column rounded to ``out_scale``, as a double.

    ``value`` must have at most ``scale`` places. NULLs are skipped; an
    empty group gives NULL.
    """
    units = ratio_units_sql(f"sum({units_of_sql(value, scale)})", f"count({value})",
                            scale, out_scale)
    return units_to_double_sql(units, out_scale)


def exact_mean_of_rounded_sql(value: str, places: int = 5) -> str:
    """Aggregate: exact mean of doubles already rounded to ``places``, as a double."""
    units = f"CAST(round({value} * {float(10 ** places)!r}D) AS DECIMAL(38,0))"
    mean = ratio_units_sql(f"sum({units})", f"count({value})", places, places)
    return units_to_double_sql(mean, places)


def exact_mean(value: str, scale: int = 0, out_scale: int = 5) -> Column:
    return F.expr(exact_mean_sql(value, scale, out_scale))


def exact_mean_of_rounded(value: str, places: int = 5) -> Column:
    return F.expr(exact_mean_of_rounded_sql(value, places))


def exact_stddev_pop_sql(value: str, scale: int = 0, places: int = 5,
                         rounded_double: bool = False) -> str:
    """Aggregate: population standard deviation from exact integer sums.

    ``sqrt(n * S2 - S1^2) / n`` over the values' integer units: the only
    rounding is the final square root, so the result does not depend on
    summation order and lands on the right side of a rounding tie.
    ``rounded_double`` means ``value`` is a double already rounded to
    ``scale`` places; otherwise it is a decimal with at most ``scale`` places.
    """
    units = (f"CAST(round({value} * {float(10 ** scale)!r}D) AS DECIMAL(38,0))"
             if rounded_double else units_of_sql(value, scale))
    n = f"CAST(count({value}) AS DECIMAL(38,0))"
    spread = f"({n} * sum({units} * {units}) - sum({units}) * sum({units}))"
    sd = (f"sqrt(CAST({spread} AS DOUBLE)) / "
          f"(CAST(count({value}) AS DOUBLE) * {float(10 ** scale)!r}D)")
    return f"round({sd}, {places})"
