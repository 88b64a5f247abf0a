"""SQL text for reference queries: exact rounded ratios written as integer arithmetic.

The reference queries state each result in plain SQL (DuckDB dialect) so
tests can compare the Spark jobs against an independent formulation.  Like
the jobs, they round exact fractions half away from zero with integer
division rather than relying on an engine's decimal division.
"""

from __future__ import annotations


def ratio(num: str, den: str, scale: int = 2) -> str:
    """SQL for num / den rounded half away from zero; num and den must be whole numbers."""
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    q = f"((2 * abs({n}) * {10 ** scale} + abs({d})) // (2 * abs({d})))"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * {q} AS DECIMAL(38,0))"
            f" * {1 / 10 ** scale if scale else 1} END)")


def pct(part: str, total: str) -> str:
    return ratio(f"100 * ({part})", total)


def mean(total: str, count: str, value_scale: int, scale: int = 2) -> str:
    return ratio(f"({total}) * {10 ** value_scale}", f"({count}) * {10 ** value_scale}", scale)


YES = "churned = 'Yes'"
NO = "churned = 'No'"
VALID_MONTH = r"regexp_full_match(month, '([0-9]{4})-(0?[1-9]|1[0-2])')"
MONTH_KEY = (r"(CAST(regexp_extract(month, '^([0-9]{4})-', 1) AS INTEGER) * 12"
             r" + CAST(regexp_extract(month, '-([0-9]{1,2})$', 1) AS INTEGER) - 1)")
