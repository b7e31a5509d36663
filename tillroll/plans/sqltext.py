"""Pieces of reference SQL, written for DuckDB, shared by the reports' SQL.

Each report ships a plain SQL statement that states what it returns, run by
the tests against the same tables. Ratios are computed there in integers so
that the text labels are exact and independent of Spark's decimal rules.
"""

from __future__ import annotations

SALES_CTE = """sales AS (
    SELECT o.order_id, o.order_date, o.product_id, p.product_name, p.product_category,
           o.quantity, p.price, CAST(o.quantity * p.price AS DECIMAL(18,2)) AS revenue,
           o.property_id, i.property_city, i.property_state
    FROM order_details o
    LEFT JOIN products p ON o.product_id = p.product_id
    LEFT JOIN properties i ON o.property_id = i.property_id
)"""


def _units(expr: str) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(36,2)) * 100 AS HUGEINT)"


def hundredths_sql(numerator: str, denominator: str) -> str:
    """numerator * 100 / denominator in hundredths, half away from zero."""
    n = _units(numerator)
    d = _units(denominator)
    return (
        f"(sign({n}) * sign({d}) * ((abs({n}) * 20000 + abs({d})) // nullif(2 * abs({d}), 0)))"
    )


def percent_sql(numerator: str, denominator: str) -> str:
    """'%' and the rounded percentage, or a bare '%' when it is undefined."""
    h = hundredths_sql(numerator, denominator)
    return f"concat('%', CAST(CAST({h} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)))"


def growth_sql(base: str, current: str) -> str:
    return percent_sql(f"(({current}) - ({base}))", base)


def mean_sql(total: str, count: str, type_name: str = "DECIMAL(10,2)") -> str:
    """total / count rounded half away from zero to two places."""
    n = _units(total)
    c = f"CAST({count} AS HUGEINT)"
    cents = f"(sign({n}) * ((abs({n}) * 2 + {c}) // nullif(2 * {c}, 0)))"
    return f"CAST(CAST({cents} AS DECIMAL(38,0)) * 0.01 AS {type_name})"
