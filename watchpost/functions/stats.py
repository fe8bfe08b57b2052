"""Distribution tails evaluated on the JVM through commons-math3, which ships with Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def chi2_upper_tail(x: Column, dof: Column) -> Column:
    """P(X >= x) for a chi-square variable: Q(dof / 2, x / 2)."""
    return F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"),
                     (dof / 2).cast("double"), (x / 2).cast("double")).cast("double")


def student_t_two_sided(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t: I(dof / (dof + t^2); dof / 2, 1 / 2)."""
    d = dof.cast("double")
    return F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), d / (d + t * t), d / 2,
                     F.lit(0.5)).cast("double")
