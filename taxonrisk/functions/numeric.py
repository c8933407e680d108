"""Numeric column expressions that handle missing values and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    isnan,
    lit,
    log1p,
    nanvl,
    try_divide,
    when,
)


def zero_if_missing(value: Column) -> Column:
    """Replace null or NaN with 0, preserving the type of ``value``."""
    return when(value.isNull() | isnan(value), 0).otherwise(value)


def log_size(value: Column) -> Column:
    """Return ``ln(1 + value)``, treating missing and negative values as 0."""
    return log1p(greatest(nanvl(value, lit(0.0)), lit(0.0)))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is neither NaN nor infinite."""
    return F.abs(value) < float("inf")
