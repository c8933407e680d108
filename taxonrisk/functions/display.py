"""Column expressions that format values for display.

Numbers use ``format_number`` because it rounds a double's exact value half to even, whereas
``round`` and ``format_string`` round its shortest decimal representation and turn 0.35 into 0.4.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_number, lit, replace, when

from taxonrisk.functions.text import strip


def format_with_commas(value: Column, decimals: int = 0) -> Column:
    """Format ``value`` with thousands separators, e.g. ``12,345``."""
    return replace(format_number(value, decimals), lit("∞"), lit("inf"))


def percent_text(rate: Column) -> Column:
    """Format a fraction as a percentage with one decimal place, e.g. ``31.8%``."""
    return concat(format_with_commas(100 * rate, 1), lit("%"))


def format_interval(low: Column, high: Column) -> Column:
    """Format bounds to one decimal place, e.g. ``0.2–1.5``; null if either is null."""
    return concat(format_with_commas(low, 1), lit("–"), format_with_commas(high, 1))


def area_text(area: Column) -> Column:
    """Format a positive mapped area as an integer; otherwise return a placeholder."""
    return when(area > 0, format_with_commas(area)).otherwise("No mapped value")


def display_name(scientific_name: Column, common_name: Column) -> Column:
    """Return ``scientific — common``, or the non-null name. Blank common names are ignored."""
    common_name = when(strip(common_name) != "", common_name)
    combined_name = concat(scientific_name, lit(" — "), common_name)
    return coalesce(combined_name, scientific_name, common_name)
