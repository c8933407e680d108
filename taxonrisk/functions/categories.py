"""Column expressions for conservation categories and the derived threat label."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from taxonrisk.domain import (
    CATEGORY_NAMES,
    MODELLED_CATEGORIES,
    NOT_THREATENED_STATUS,
    THREATENED_CATEGORIES,
    THREATENED_STATUS,
    UNKNOWN,
)


def is_modelled(category: Column) -> Column:
    """Return whether the code exactly matches one of the five modelled categories."""
    return category.isin(*MODELLED_CATEGORIES)


def threat_label(category: Column) -> Column:
    """Return 1 for a threatened category, otherwise 0."""
    return when(category.isin(*THREATENED_CATEGORIES), 1).otherwise(0)


def threat_status(label: Column) -> Column:
    """Map a 0/1 label or prediction to its status string."""
    return when(label == 1, THREATENED_STATUS).otherwise(NOT_THREATENED_STATUS)


def category_label(category: Column) -> Column:
    """The code with its meaning, as in ``VU — Vulnerable``; an unknown code repeats itself."""
    names = map_from_arrays(
        lit(list(CATEGORY_NAMES)), lit(list(CATEGORY_NAMES.values()))
    )
    return concat(
        category, lit(" — "), coalesce(try_element_at(names, category), category)
    )


def fill_unknown_taxon(taxon: Column) -> Column:
    """Replace a null taxon with ``Unknown``. Empty strings are left unchanged."""
    return coalesce(taxon, lit(UNKNOWN))
