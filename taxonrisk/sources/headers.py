"""Column resolution for headers that vary between files."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, array_remove, col, get, lit, transform

from taxonrisk.operators.schema import Synonyms


def resolve_header_positions(header: Column, columns: Synonyms) -> Column:
    """Return the 1-based ``header`` position of each column's highest-priority matching synonym, or null."""

    def find_position(synonyms: Column) -> Column:
        positions = transform(
            synonyms, lambda name: array_position(header, name).cast("int")
        )
        return get(array_remove(positions, 0), 0)

    return transform(
        lit([list(synonyms) for synonyms in columns.values()]), find_position
    )


def has_columns(columns: Synonyms, required: Sequence[str]) -> Column:
    """Check that a row's file has all ``required`` columns, using its ``positions`` for ``columns``."""
    all_present = lit(True)
    for name in required:
        all_present &= col("positions")[list(columns).index(name)].isNotNull()
    return all_present
