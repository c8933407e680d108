"""Helpers for normalizing, validating and aligning source schemas."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from taxonrisk.domain import InputError
from taxonrisk.functions.text import normalize_header

# Maps each output column to its accepted normalized headers, in priority order.
Synonyms = Mapping[str, Sequence[str]]


def column(name: str) -> Column:
    """Reference a column by its literal ``name``, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize column names to be trimmed, lowercase and free of spaces."""
    names = [normalize_header(name) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def resolve_synonyms(columns: Sequence[str], synonyms: Synonyms) -> dict[str, str]:
    """Map each output column to its highest-priority header in ``columns``, omitting it if none."""
    matches = {
        name: [h for h in headers if h in columns] for name, headers in synonyms.items()
    }
    return {name: headers[0] for name, headers in matches.items() if headers}


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Raise :class:`InputError` listing any of ``names`` that are missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise InputError(f"{description} lacks required columns: {', '.join(missing)}")


def select_columns(
    df: DataFrame, names: Sequence[str], strict: bool = True
) -> DataFrame:
    """Select the named columns. Missing ones raise an error if ``strict``, else are skipped."""
    if strict:
        require_columns(df, names, "the table")
    return df.select(*[column(name) for name in names if name in df.columns])


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
