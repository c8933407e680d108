"""Exact-size random samples and splits that do not depend on row order or partitioning.

Each row gets a sort key (its ``draw``) from a seeded hash of its ID columns, and the rows with the
lowest keys are selected. Hashes are uniform, so their leading bits divide the rows into evenly
sized slices. The row counts per slice locate the cutoff key, so only the slice that contains it is
sorted. Selection is then a filter with no shuffle, and is deterministic across task retries.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from taxonrisk.domain import LABEL_COLUMN, SEED, InputError, get_row_id_columns
from taxonrisk.operators.ordering import slice_count

TEST_FRACTION = 0.2


class _StratifiedSampler:
    """Hash-based sampler for a DataFrame with a small number of strata."""

    def __init__(self, df: DataFrame, stratum: Column, seed: int):
        id_columns = get_row_id_columns(df)
        row_hash = xxhash64(lit(seed), *id_columns)
        self._rows = df
        self._stratum = stratum
        self._draw = struct(row_hash.alias("hash"), *id_columns)
        self._slice = shiftright(row_hash, 64 - slice_count(df).bit_length())
        self._slice_sizes = defaultdict(dict)
        for stratum_value, slice_id, size in (
            df.groupBy(stratum, self._slice).count().collect()
        ):
            self._slice_sizes[stratum_value][slice_id] = size

    def counts(self) -> dict[int | None, int]:
        return {
            stratum_value: sum(sizes.values())
            for stratum_value, sizes in self._slice_sizes.items()
        }

    def among_lowest(self, quotas: Mapping[int, int]) -> Column:
        """Build a predicate matching exactly ``quotas[s]`` rows of stratum ``s``, if it has enough."""
        # For each stratum, the rank of the cutoff row within the slice that contains it.
        cutoff_rank = lit(None)
        for stratum_value, remaining in quotas.items():
            for slice_id, size in sorted(self._slice_sizes[stratum_value].items()):
                if 0 < remaining <= size:
                    in_slice = (self._stratum == stratum_value) & (
                        self._slice == slice_id
                    )
                    cutoff_rank = when(in_slice, remaining).otherwise(cutoff_rank)
                remaining -= size

        rank = row_number().over(Window.partitionBy("stratum").orderBy("draw"))
        columns = {
            "stratum": self._stratum,
            "draw": self._draw,
            "last_place": cutoff_rank,
        }
        cutoffs = (
            self._rows.select(*[value.alias(name) for name, value in columns.items()])
            .dropna(subset="last_place")
            .withColumn("place", rank)
            .filter(col("place") == col("last_place"))
        )
        is_selected = lit(False)
        for cutoff in cutoffs.collect():
            cutoff_key = struct(*map(lit, cutoff.draw)).cast(
                cutoffs.schema["draw"].dataType
            )
            is_selected |= (self._stratum == cutoff.stratum) & (
                self._draw <= cutoff_key
            )
        return is_selected


def uniform_sample(df: DataFrame, sample_size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``sample_size`` rows without replacement, or all rows if there are fewer."""
    sampler = _StratifiedSampler(df, lit(True), seed)
    keep_all = sum(sampler.counts().values()) <= sample_size
    return df if keep_all else df.filter(sampler.among_lowest({True: sample_size}))


def holdout_quotas(counts: Mapping[int, int], test_fraction: float) -> dict[int, int]:
    """Allocate ``ceil(test_fraction * total)`` test rows across labels by largest remainder."""
    total = sum(counts.values())
    n_test = math.ceil(Fraction(str(test_fraction)) * total)
    exact_quotas = {
        label: Fraction(n_test * count, total or 1) for label, count in counts.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    labels_by_remainder = sorted(
        counts, key=lambda label: (quotas[label] - exact_quotas[label], label)
    )
    for label in labels_by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


@dataclass(frozen=True)
class SplitSizes:
    """Train and test row counts per label, independent of which rows are sampled."""

    train: dict[int, int]
    test: dict[int, int]

    @classmethod
    def of(
        cls, counts: Mapping[int, int], test_fraction: float = TEST_FRACTION
    ) -> "SplitSizes":
        test = holdout_quotas(counts, test_fraction)
        return cls({label: counts[label] - test[label] for label in counts}, test)

    @property
    def n_train(self) -> int:
        return sum(self.train.values())

    @property
    def n_test(self) -> int:
        return sum(self.test.values())


@dataclass(frozen=True)
class Split:
    """Labelled ``rows`` with a ``split`` column set to ``train`` or ``test``."""

    rows: DataFrame
    sizes: SplitSizes

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("split") == "test")


def _binary_label() -> Column:
    """Return the label if it is 0 or 1, else null, so grouping yields at most three groups."""
    return when(col(LABEL_COLUMN).isin(0, 1), col(LABEL_COLUMN))


def _fill_missing_label_counts(counts: Mapping[int | None, int]) -> dict[int, int]:
    if None in counts:
        raise InputError(f"{LABEL_COLUMN} must be 0 or 1 in every row")
    return {label: counts.get(label, 0) for label in (0, 1)}


def label_counts(df: DataFrame) -> dict[int, int]:
    """Return the row counts for labels 0 and 1."""
    return _fill_missing_label_counts(
        dict(df.groupBy(_binary_label()).count().collect())
    )


def stratified_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Split:
    """Hold out ``test_fraction`` of the rows as a test set, stratified by label.

    ``df`` is scanned several times, so it should be materialized.
    """
    sampler = _StratifiedSampler(df, _binary_label(), seed)
    sizes = SplitSizes.of(_fill_missing_label_counts(sampler.counts()), test_fraction)
    split_name = when(sampler.among_lowest(sizes.test), "test").otherwise("train")
    return Split(df.withColumn("split", split_name), sizes)
