"""Tail probabilities for test statistics (Student t and standard normal)."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom, from the Commons Math library of Spark."""
    if math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    library = SparkSession.active()._jvm.org.apache.commons.math3.distribution
    return 2.0 * library.TDistribution(float(df)).cumulativeProbability(-abs(float(t)))


def normal_two_sided_p(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    if math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))
