"""An inner join that handles skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from taxonrisk.operators.joins import find_salt, fits_broadcast, lookup_join


def skew_join(
    df: DataFrame, lookup: DataFrame, join_key: str, by: Sequence[str]
) -> DataFrame:
    """Inner join two materialised tables without sending all rows of a hot key to one task.

    ``lookup`` is broadcast if its files are small. Otherwise the keys in ``df`` are counted, and
    hot keys are salted using the ``by`` columns to spread their rows across tasks.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), join_key)
    return lookup_join(df, lookup, join_key, "inner", find_salt(df, join_key, by))
