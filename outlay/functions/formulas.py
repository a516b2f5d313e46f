"""Numeric expressions as Spark SQL strings.

Operators define their columns as `name="formula"` pairs, which keeps business rules readable and
takes one JVM call per column. The `D` suffix makes a numeric literal a double, not a decimal.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trillion amounts of this size can be summed without overflowing a 38-digit decimal.
EXACT_AMOUNT_LIMIT = "1e24"


def named_exprs(**formulas: str) -> list[Column]:
    """Build one aliased column per formula. Formulas may use earlier aliases from the same call."""
    return [F.expr(f"{formula} AS `{name}`") for name, formula in formulas.items()]


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def is_in(value: str, labels: Iterable[str]) -> str:
    """Check whether `value` is in `labels`, returning false for null."""
    return f"coalesce({value} IN ({', '.join(map(quoted, labels))}), false)"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from `(condition, result)` pairs, evaluated in order."""
    cases = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {cases} ELSE {otherwise} END" if cases else otherwise


def total(amount: str, where: str | None = None) -> str:
    """Sum `amount`, returning 0 for empty input."""
    summand = f"IF({where}, {amount}, NULL)" if where else amount
    return f"coalesce(sum({summand}), 0D)"


def cents(amount: str) -> str:
    """Convert `amount` to whole cents as a decimal, rounding half to even.

    Returns null for magnitudes of `EXACT_AMOUNT_LIMIT` or more. Casting through bigint avoids a
    slow double-to-decimal cast for nearly all amounts.
    """
    rounded_cents = f"rint(({amount}) * 100)"
    return case_when(
        [
            (
                f"abs({amount}) < 9e16",
                f"CAST(bigint({rounded_cents}) AS DECIMAL(28, 0))",
            ),
            (
                f"abs({amount}) < {EXACT_AMOUNT_LIMIT}",
                f"CAST({rounded_cents} AS DECIMAL(28, 0))",
            ),
        ]
    )


def excess(amount: str) -> str:
    """Return `amount` if it is out of range for `cents`, otherwise null."""
    return f"IF(abs({amount}) < {EXACT_AMOUNT_LIMIT}, NULL, {amount})"


def exact_sum(amount: str, where: str | None = None) -> str:
    """Sum whole-cent amounts into a subtotal struct that is exact regardless of row order.

    The `cents` field is a decimal. Outliers that would overflow it are summed in `excess`.
    """
    return _subtotal_expr(cents(amount), excess(amount), where)


def rolled_up(subtotal: str, where: str | None = None) -> str:
    """Roll up subtotal structs, such as those from `exact_sum`, into a single subtotal."""
    return _subtotal_expr(f"{subtotal}.cents", f"{subtotal}.excess", where)


def subtotal_to_double(subtotal: str) -> str:
    """Convert a subtotal struct to the nearest double for output."""
    return f"(double({subtotal}.cents * 0.01) + {subtotal}.excess)"


def money_sum(amount: str, where: str | None = None) -> str:
    """Sum whole-cent amounts exactly and return a double, or 0 for empty input."""
    return subtotal_to_double(exact_sum(amount, where))


def _subtotal_expr(cents_expr: str, excess_expr: str, where: str | None) -> str:
    summand = f"IF({where}, {cents_expr}, NULL)" if where else cents_expr
    return f"named_struct('cents', coalesce(sum({summand}), 0), 'excess', {total(excess_expr, where)})"


def weighted_mean(value: str, weight: str) -> str:
    """Return the mean of `value` weighted by `weight`, or null if the weights sum to 0."""
    return f"try_divide(sum(({value}) * {weight}), sum({weight}))"


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Return the weighted sum of the columns in `weights`."""
    return " + ".join(f"{weight}D * {column}" for column, weight in weights.items())


def round_even(value: str, digits: int) -> str:
    """Round `value` to `digits` decimal places using half-even rounding."""
    return f"(rint(({value}) * 1e{digits}) / 1e{digits})"


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Round a ratio like `round_even`, scaling before dividing so that exact ties are preserved."""
    return f"(rint(try_divide(({numerator}) * 1e{digits}, {denominator})) / 1e{digits})"


def score(value: str) -> str:
    """Clamp `value` to the range [0, 100]."""
    return f"least(greatest({value}, 0D), 100D)"
