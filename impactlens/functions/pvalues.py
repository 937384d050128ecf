"""Distribution tails for the tests, evaluated in the JVM.

Spark SQL has no error function or incomplete gamma function, but the Apache
Commons Math library ships with Spark. ``try_reflect`` calls it per row and
returns text, which is cast back to double. Reflection is non-deterministic
to the optimizer, so these columns belong in a final projection, never inside
an aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *args).cast("double")


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function: erfc(-z / sqrt(2)) / 2."""
    arg = (-z / F.lit(math.sqrt(2.0))).cast("double")
    return F.when(z.isNotNull(), _reflect(_ERF, "erfc", arg) / 2.0)


def chi2_upper_tail(statistic: Column, dof: Column) -> Column:
    """P(X >= statistic) for a chi-square variable: Q(dof / 2, statistic / 2)."""
    a = (dof.cast("double") / 2.0).cast("double")
    x = (statistic.cast("double") / 2.0).cast("double")
    value = _reflect(_GAMMA, "regularizedGammaQ", a, x)
    return F.when(statistic.isNotNull() & dof.isNotNull() & (dof > 0), F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)))
