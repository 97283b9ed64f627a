"""Distribution tails as Spark column expressions.

Neither Spark SQL nor pandas ships the normal or Student distribution
functions, so the tails call Apache Commons Math, which is on Spark's
classpath, through ``try_reflect``. Reflection is outside whole-stage
codegen, so these expressions belong on small aggregate tables (one row per
comparison), never on user-level rows. ``try_reflect`` returns null on a
null argument instead of failing the job.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"

# Above this many degrees of freedom the incomplete beta function loses
# precision. The normal tail with its first-order correction in 1 / df is then
# exact to about 1 / df squared, so the p-value does not jump there.
STUDENT_NORMAL_SWITCH = 1e8


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def erfc(x: Column) -> Column:
    """Complementary error function."""
    return _reflect_double(_ERF, "erfc", x)


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided p-value ``2 * (1 - Phi(|z|))``, computed as ``erfc(|z| / sqrt 2)``.

    Working with the tail directly keeps precision far out, where
    ``1 - Phi`` would round to zero.
    """
    return erfc(F.abs(z) / F.lit(math.sqrt(2.0)))


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function ``Phi(x) = erfc(-x / sqrt 2) / 2``."""
    return erfc(-x / F.lit(math.sqrt(2.0))) * F.lit(0.5)


def student_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t with fractional ``df`` degrees of freedom.

    ``P(|T| > |t|) = I_{df / (df + t^2)}(df / 2, 1 / 2)``, the regularised
    incomplete beta function.
    """
    x = df / (df + t * t)
    student = _reflect_double(_BETA, "regularizedBeta", x, df / F.lit(2.0), F.lit(0.5))
    size = F.abs(t)
    density = F.exp(-t * t / 2) / F.lit(math.sqrt(2 * math.pi))
    corrected = normal_two_sided_p(t) + density * (size * size * size + size) / (2 * df)
    return F.when(df > F.lit(STUDENT_NORMAL_SWITCH), corrected).otherwise(student)


def chi_square_p(statistic: Column, df: Column) -> Column:
    """Probability that a chi-square variable with ``df`` degrees of freedom exceeds ``statistic``.

    The upper incomplete gamma function keeps its precision far out in the tail.
    """
    return _reflect_double(_GAMMA, "regularizedGammaQ", df / F.lit(2.0), statistic / F.lit(2.0))
