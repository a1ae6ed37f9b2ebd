"""SQL text for exact half-up rounding in DuckDB reference queries.

DuckDB divides decimals in floating point, so a mean or ratio that lands on a
half cent could round the other way. These fragments divide integers instead:
for a quotient x / y rounded to s places, ``(2 * |x| * 10^s + |y|) // (2 * |y|)``
units of 10^-s, with the sign restored.
"""

from __future__ import annotations


def _decimal_units(scale: int) -> str:
    return "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"


def _as_decimal(units: str, scale: int) -> str:
    return (f"CAST(CAST({units} AS DECIMAL(38,0)) * CAST({_decimal_units(scale)} AS DECIMAL({scale + 1},{scale}))"
            f" AS DECIMAL(38,{scale}))")


def mean_sql(total: str, count: str, scale_in: int = 2, scale_out: int = 2) -> str:
    """Half-up rounded ``total / count``; NULL when count is 0 or NULL."""
    m = max(scale_in, scale_out)
    x = f"CAST(({total}) * {10 ** m} AS HUGEINT)"
    d = f"(CAST(NULLIF({count}, 0) AS HUGEINT) * {10 ** (m - scale_out)})"
    units = f"(sign({x}) * ((2 * abs({x}) + {d}) // (2 * {d})))"
    return _as_decimal(units, scale_out)


def ratio_sql(numerator: str, denominator: str, scale_out: int = 2, scale_in: int = 2) -> str:
    """Half-up rounded ``numerator / denominator`` of two decimals; NULL when the denominator is 0."""
    x = f"CAST(({numerator}) * {10 ** scale_in} AS HUGEINT)"
    y = f"CAST(NULLIF(({denominator}) * {10 ** scale_in}, 0) AS HUGEINT)"
    units = f"(sign({x}) * sign({y}) * ((2 * abs({x}) * {10 ** scale_out} + abs({y})) // (2 * abs({y}))))"
    return _as_decimal(units, scale_out)
