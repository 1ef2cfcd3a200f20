"""Statistical expressions built from Spark columns.

The tests need two special functions that Spark SQL lacks: the complementary error
function (p-value of a 1-degree-of-freedom chi-squared statistic) and the regularised
incomplete beta function (p-value of Student's t test for a correlation). Both come from
Apache Commons Math, which ships with Spark, called through the built-in ``reflect``.
``reflect`` returns text and fails on a null argument, so each call is guarded and cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIFT_FLOOR = 0.001  # a non-user conversion rate below this is floored when forming lift


def rate(flag: Column) -> Column:
    """Share of rows where a boolean is true (null counts as false)."""
    return F.avg(F.coalesce(flag, F.lit(False)).cast("int"))


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def lift(used_rate: Column, not_used_rate: Column) -> Column:
    """Conversion among users over conversion among non-users, the latter floored."""
    return used_rate / F.greatest(not_used_rate, F.lit(LIFT_FLOOR))


def erfc(x: Column) -> Column:
    """Complementary error function of a double column (null in, null out)."""
    call = F.call_function(
        "reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), x.cast("double")
    )
    return F.when(x.isNotNull(), call.cast("double"))


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularised incomplete beta I(x; a, b) (null if any argument is null)."""
    call = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    )
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call.cast("double"))


def yates_chi2(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Yates-corrected chi-squared statistic of the 2x2 table [[a, b], [c, d]].

    chi2 = n * max(|ad - bc| - n/2, 0)^2 / ((a+b)(c+d)(a+c)(b+d)); computed in doubles so
    that large counts cannot overflow. Null when a margin is empty.
    """
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    n = a + b + c + d
    diff = F.greatest(F.abs(a * d - b * c) - n / F.lit(2.0), F.lit(0.0))
    den = (a + b) * (c + d) * (a + c) * (b + d)
    return F.try_divide(n * diff * diff, den)


def chi2_p_value(chi2: Column) -> Column:
    """Upper tail of chi-squared with one degree of freedom: erfc(sqrt(chi2 / 2))."""
    return erfc(F.sqrt(chi2 / F.lit(2.0)))


def pearson_from_sums(n: Column, sx: Column, sxx: Column, sxy: Column, sy: Column) -> Column:
    """Pearson correlation of x with a 0/1 label from the sums n, Σx, Σx², Σxy and Σy.

    Zeros add nothing to the sums, so sparse per-user counts suffice. Null when either
    variable is constant.
    """
    n, sx, sxx, sxy, sy = (v.cast("double") for v in (n, sx, sxx, sxy, sy))
    cov = n * sxy - sy * sx
    var_x = n * sxx - sx * sx
    var_y = n * sy - sy * sy
    den = F.sqrt(var_x * var_y)
    return F.when((var_x > 0) & (var_y > 0), cov / den)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Two-sided p of the t test of zero correlation with n - 2 degrees of freedom.

    Equals I(1 - r^2; (n - 2)/2, 1/2); null when n <= 2 or r is null.
    """
    df = n.cast("double") - F.lit(2.0)
    x = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - r * r))
    return F.when((n > 2) & r.isNotNull(), regularized_beta(x, df / F.lit(2.0), F.lit(0.5)))
