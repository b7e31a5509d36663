"""Exact decimal arithmetic for shares, growth rates and means.

Reports show ratios as text such as ``%17.42``, so one wrong last digit is a
wrong answer. Spark's decimal division keeps a limited number of places and
rounds half up before the final rounding, which can round twice. These helpers
instead work on whole numbers of the smallest unit (cents, hundredths of a
percent) and round once, half away from zero.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "DECIMAL(38,0)"

# The helpers below take SQL expression text: a column name ('revenue',
# '`odd name`') or an expression ('sum(revenue)'). Each builds its result as
# one SQL expression parsed once, which keeps building a report cheap even
# though the exact arithmetic repeats its inputs many times.


_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def _input(text: str) -> str:
    """A bare column name in backticks, so that names such as 'lines' read as columns."""
    return f"`{text}`" if _NAME.fullmatch(text) else f"({text})"


def _units_sql(value: str, scale: int) -> str:
    """The value times 10**scale as an exact whole number (decimal(38,0))."""
    return f"CAST(CAST(({value}) AS DECIMAL(36,2)) * {10 ** scale}BD AS {_WHOLE})"


def _rounded_quotient_sql(numerator: str, denominator: str) -> str:
    n_abs = f"abs({numerator})"
    d_abs = f"abs({denominator})"
    doubled = f"(({n_abs}) * 2 + {d_abs})"
    # Taking the remainder off first leaves a division without one, exact at any size.
    magnitude = f"CAST(({doubled} - {doubled} % ({d_abs} * 2)) / ({d_abs} * 2) AS {_WHOLE})"
    negative = f"(({numerator}) < 0) <> (({denominator}) < 0)"
    return (
        f"(CASE WHEN ({denominator}) = 0 THEN CAST(NULL AS {_WHOLE}) "
        f"WHEN {negative} THEN -{magnitude} ELSE {magnitude} END)"
    )


def _hundredths_sql(numerator: str, denominator: str) -> str:
    return _rounded_quotient_sql(f"{_units_sql(numerator, 2)} * 10000", _units_sql(denominator, 2))


def _percent_value_sql(numerator: str, denominator: str) -> str:
    hundredths = _hundredths_sql(numerator, denominator)
    return f"CAST(CAST({hundredths} AS {_WHOLE}) * 0.01BD AS DECIMAL(38,2))"


def rounded_quotient(numerator: str, denominator: str) -> Column:
    """round(numerator / denominator), half away from zero, as a decimal(38,0).

    Both arguments must be whole numbers (decimal(38,0)). Returns null when
    either is null or the denominator is zero.
    """
    return F.expr(_rounded_quotient_sql(_input(numerator), _input(denominator)))


def hundredths_of_percent(numerator: str, denominator: str) -> Column:
    """numerator * 100 / denominator in hundredths, rounded half away from zero.

    Works for integers and for decimals with at most two places.
    """
    return F.expr(_hundredths_sql(_input(numerator), _input(denominator)))


def percent_value(numerator: str, denominator: str) -> Column:
    """The percentage as decimal(38,2); null for a null or zero denominator."""
    return F.expr(_percent_value_sql(_input(numerator), _input(denominator)))


def _percent_label_sql(numerator: str, denominator: str) -> str:
    return f"concat('%', coalesce(CAST({_percent_value_sql(numerator, denominator)} AS STRING), ''))"


def percent_label(numerator: str, denominator: str) -> Column:
    """'%' followed by the percentage with two places: %17.42, %-1.39, %0.00.

    A null numerator, or a null or zero denominator, gives a bare '%'.
    """
    return F.expr(_percent_label_sql(_input(numerator), _input(denominator)))


def growth_label(base: str, current: str) -> Column:
    """'%' then (current - base) * 100 / base, as in percent_label."""
    base, current = _input(base), _input(current)
    return F.expr(_percent_label_sql(f"{current} - {base}", base))


def exact_mean(total: str, count: str, type_name: str = "decimal(10,2)") -> Column:
    """total / count rounded half away from zero to two places.

    total is a sum of values with at most two decimal places; count is the
    number of values summed. Null when count is zero or total is null.
    """
    cents = _rounded_quotient_sql(
        _units_sql(_input(total), 2), f"CAST({_input(count)} AS {_WHOLE})"
    )
    return F.expr(f"CAST(CAST({cents} AS {_WHOLE}) * 0.01BD AS {type_name})")
