"""Numeric SQL expressions that never raise and treat NaN and infinity as missing."""

# Values within this tolerance of a bin edge, outlier fence or cap are treated as equal to it.
EDGE_TOLERANCE = 1e-9


def finite(value: str) -> str:
    """Return the value, or null if it is NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def ratio(numerator: str, denominator: str) -> str:
    """Return the quotient, or 0 if it is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def coefficient_of_variation(std: str, mean: str) -> str:
    """Return the signed ratio of standard deviation to mean, or 0 if the mean is near zero."""
    return f"if(abs({mean}) > 1e-8, ({std}) / ({mean}), 0D)"


def decompose_double(value: str) -> str:
    """Decompose a double into a struct of integer ``units`` and a ``unit`` whose product is exactly the input.

    The unit is the spacing (ULP) to the next double towards 0, so values of similar magnitude share it. If that
    spacing is zero or undefined, as for 0 or NaN, the value itself is used as the unit.
    """
    ulp = f"({value} - {value} * {1 - 2**-53!r}D)"
    is_valid = f"{ulp} != 0 AND NOT isnan({ulp})"
    return f"struct(if({is_valid}, bigint({value} / {ulp}), 1L) AS units, if({is_valid}, {ulp}, {value}) AS unit)"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def kolmogorov_tail(scaled_gap: str) -> str:
    """Return the asymptotic two-sided p-value for a KS statistic scaled by sqrt(n*m/(n+m)).

    The first 100 terms of the series reach double precision for inputs of at least 0.1. Below that, the p-value is 1.
    """
    term = f"pow(-1D, _k - 1) * exp(-2D * pow(_k * ({scaled_gap}), 2))"
    series = f"2D * aggregate(sequence(1, 100), 0D, (_sum, _k) -> _sum + {term})"
    return f"CASE WHEN {scaled_gap} < 0.1D THEN 1D WHEN {scaled_gap} >= 0.1D THEN least({series}, 1D) END"
