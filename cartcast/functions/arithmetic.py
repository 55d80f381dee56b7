"""Division and logarithm helpers with defined results at zero, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = "double('Infinity')"


def divide_or_infinity(
    numerator: str, denominator: str, allow_infinity: bool = True
) -> Column:
    """Divide, returning infinity with the numerator's sign for nonzero/0 and null for 0/0.

    A purchase with no browse events is a useful signal that null would hide. For consumers that do not support
    infinite values, set `allow_infinity` to False to return null instead.
    """
    if not allow_infinity:
        return divide_or_null(numerator, denominator)
    return F.expr(
        f"CASE WHEN ({denominator}) = 0 AND ({numerator}) <> 0 THEN signum({numerator}) * {INFINITY} "
        f"ELSE try_divide({numerator}, {denominator}) END"
    )


def divide_or_null(numerator: str, denominator: str) -> Column:
    """Divide, returning null if the denominator is 0 or either operand is null."""
    return F.expr(f"try_divide({numerator}, {denominator})")


def divide_or_zero(numerator: str, denominator: str) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def log_score(score: str) -> Column:
    """Return the natural log of `score`: -infinity for 0, so those rows still sort last, and null if negative."""
    return F.expr(f"CASE WHEN ({score}) = 0 THEN -{INFINITY} ELSE ln({score}) END")


def f_measure(
    hits: str, predicted: str, actual: str, precision_weight: int, recall_weight: int
) -> Column:
    """Return the weighted harmonic mean of precision (`hits / predicted`) and recall (`hits / actual`).

    The result is 0 if there are no hits. It is computed from the counts in a single division so that equal fractions
    produce identical doubles.
    """
    return divide_or_zero(
        f"{precision_weight + recall_weight} * ({hits})",
        f"{precision_weight} * ({predicted}) + {recall_weight} * ({actual})",
    )
