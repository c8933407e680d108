"""Reports on extinction risk by species range size.

Computing bin edges takes a full pass before any row can be binned, so these reports materialize
the few columns they need once and reuse them for each pass.
"""

import math
from collections.abc import Collection, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    floor,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    when,
)

from taxonrisk.domain import LABEL_COLUMN, SEED, STATUSES, get_row_id_columns
from taxonrisk.functions.categories import threat_status
from taxonrisk.functions.display import format_interval
from taxonrisk.functions.numeric import is_finite
from taxonrisk.operators.joins import find_salt, fits_broadcast, lookup_join
from taxonrisk.operators.ordering import (
    approx_bin_edges,
    bin_number,
    exact_bin_edges,
    quantile_edges_by_group,
)
from taxonrisk.operators.sampling import uniform_sample
from taxonrisk.runtime import materialize

SIZE_COL = "log_range_area"
DEFAULT_BINS = 5


def mapped_species(features: DataFrame) -> DataFrame:
    """Filter to species with a positive total range area."""
    return features.filter((col("range_area") > 0) & col(SIZE_COL).isNotNull())


def mapped_species_by_status(
    features: DataFrame, statuses: Collection[str] = STATUSES
) -> DataFrame:
    """Add a readable threat ``status`` column to the mapped species and filter to ``statuses``."""
    with_status = mapped_species(features).withColumn(
        "status", threat_status(col(LABEL_COLUMN))
    )
    return with_status.filter(col("status").isin(list(statuses)))


def _edge_array(edges: Sequence[float]) -> Column:
    return lit(list(edges)).cast("array<double>")


def _bin_bounds(edges: Sequence[float]) -> list[Column]:
    bounds = _edge_array(edges)
    bin_index = col("bin")
    return [
        get(bounds, bin_index).alias("bin_low"),
        get(bounds, bin_index + 1).alias("bin_high"),
    ]


def _bin_aggs(value_col: str, suffix: str) -> list[Column]:
    return [
        F.count(value_col).alias("n_species"),
        (100 * avg(LABEL_COLUMN)).alias("threatened_percentage"),
        F.min(value_col).alias(f"min_{suffix}"),
        F.max(value_col).alias(f"max_{suffix}"),
    ]


def _summarize_bins(sizes: DataFrame, edges: Sequence[float]) -> DataFrame:
    """Aggregate to one row per bin. A null placeholder row for each bin preserves empty bins."""
    all_bins = sizes.sparkSession.range(max(len(edges) - 1, 0), numPartitions=1)
    return (
        sizes.withColumn("bin", bin_number(col(SIZE_COL), _edge_array(edges)))
        .filter(lit(len(edges) > 1))
        .unionByName(all_bins.select(col("id").cast("int").alias("bin")), True)
        .groupBy("bin")
        .agg(*_bin_aggs(SIZE_COL, "log_range"))
    )


def range_quantile_bins(features: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Return each mapped species with its exact range size quantile bin and that bin's edges.

    Equal sizes share a bin. If all sizes are equal, no bin is assigned.
    """
    sizes = materialize(
        mapped_species(features).select(*get_row_id_columns(features), SIZE_COL)
    )
    edges = exact_bin_edges(sizes, SIZE_COL, bins)
    binned = sizes.withColumn("bin", bin_number(col(SIZE_COL), _edge_array(edges)))
    return binned.select("*", *_bin_bounds(edges))


def range_bucket_profile(features: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Return the species count, threatened percentage and min/max size per range size bin."""
    sizes = materialize(mapped_species(features).select(SIZE_COL, LABEL_COLUMN))
    label = format_interval(col("min_log_range"), col("max_log_range"))
    return _summarize_bins(sizes, exact_bin_edges(sizes, SIZE_COL, bins)).withColumn(
        "range_label", label
    )


def approx_range_buckets(
    features: DataFrame, bins: int = DEFAULT_BINS, relative_error: float = 0.0002
) -> DataFrame:
    """Return the exact species count and threatened percentage per bin, using approximate edges."""
    sizes = materialize(mapped_species(features).select(SIZE_COL, LABEL_COLUMN))
    edges = approx_bin_edges(sizes, SIZE_COL, bins, relative_error)
    return _summarize_bins(sizes, edges).select(
        "bin", *_bin_bounds(edges), "n_species", "threatened_percentage"
    )


def range_extremes(profile: DataFrame, min_species: int = DEFAULT_BINS) -> DataFrame:
    """Compare the first and last bins of a :func:`range_bucket_profile` in a single row.

    The result is empty if the profile covers fewer than ``min_species`` species.
    """
    return (
        profile.agg(
            min_by("n_species", "bin").alias("n_smallest"),
            min_by("threatened_percentage", "bin").alias("smallest_range_pct"),
            max_by("n_species", "bin").alias("n_largest"),
            max_by("threatened_percentage", "bin").alias("largest_range_pct"),
            F.sum("n_species").alias("covered"),
        )
        .filter(col("covered") >= min_species)
        .drop("covered")
    )


def range_buckets_by_class(features: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Summarize non-empty per-class quantile bins, for classes with at least ``bins`` species."""
    classified = mapped_species(features).filter(col("class_final").isNotNull())
    row_id = monotonically_increasing_id().alias("number")
    sizes = materialize(
        classified.select("class_final", SIZE_COL, LABEL_COLUMN, row_id)
    )
    edges = quantile_edges_by_group(sizes, SIZE_COL, bins, ["class_final"])
    valid_edges = materialize(edges.filter((col("n") >= bins) & (size("edges") > 1)))
    salt = None
    if fits_broadcast(valid_edges):
        valid_edges = broadcast(valid_edges)
    else:
        salt = find_salt(sizes, "class_final", ["number"])
    return (
        lookup_join(sizes, valid_edges, "class_final", "inner", salt)
        .groupBy("class_final", bin_number(col(SIZE_COL), col("edges")).alias("bin"))
        .agg(*_bin_aggs(SIZE_COL, "log_range"))
    )


def sighting_spread_profile(features: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Summarize threat by geographic spread of sightings, including species with no range map."""
    spread_col = "log_gbif_geo_spread"
    sighted = features.filter(col("gbif_geo_spread") > 0)
    spreads = materialize(
        sighted.select(
            spread_col, LABEL_COLUMN, (col("range_area") > 0).alias("mapped")
        )
    )
    edges = _edge_array(exact_bin_edges(spreads, spread_col, bins))
    n_species, *other_aggs = _bin_aggs(spread_col, "log_spread")
    return (
        spreads.groupBy(bin_number(col(spread_col), edges).alias("bin"))
        .agg(n_species, count_if(~col("mapped")).alias("n_unmapped"), *other_aggs)
        .filter(col("bin").isNotNull())
    )


def histogram_step(span: float, max_bins: int) -> float:
    """Return the bin width: ``span / max_bins`` rounded up to 1, 2 or 5 times a power of ten."""
    if not span / max_bins:
        return 1.0
    exponents = count(math.floor(math.log10(span / max_bins)))
    steps = (
        float(f"{digit}e{exponent}") for exponent in exponents for digit in (1, 2, 5)
    )
    return next(step for step in steps if step and span / step <= max_bins)


def range_histogram(
    features: DataFrame, statuses: Collection[str] = STATUSES, max_bins: int = 40
) -> DataFrame:
    """Count mapped species by status and log range area, using a rounded bin width.

    Infinite areas do not affect the width and go into an overflow bin after the last finite one.
    """
    sizes = materialize(
        mapped_species_by_status(features, statuses).select(SIZE_COL, "status")
    )
    finite = is_finite(col(SIZE_COL))
    low, high = sizes.filter(finite).agg(F.min(SIZE_COL), F.max(SIZE_COL)).first()
    step = histogram_step(0.0 if high is None else high - low, max_bins)
    overflow_bin = 0 if high is None else math.floor(high / step) + 1
    bin_index = when(finite, floor(col(SIZE_COL) / step)).otherwise(overflow_bin)
    index = col("bin_index").cast("double")
    return (
        sizes.groupBy(bin_index.alias("bin_index"), "status")
        .count()
        .select(
            "bin_index",
            "status",
            (index * step).alias("bin_start"),
            when(index == overflow_bin, math.inf)
            .otherwise((index + 1) * step)
            .alias("bin_end"),
            col("count").alias("n_species"),
        )
    )


def range_display_sample(
    features: DataFrame,
    statuses: Collection[str] = STATUSES,
    sample_size: int = 12_000,
    seed: int = SEED,
) -> DataFrame:
    """Return a deterministic uniform sample of mapped species that is small enough to plot."""
    mapped = mapped_species_by_status(features, statuses)
    population = materialize(
        mapped.select(*get_row_id_columns(features), SIZE_COL, "status")
    )
    return uniform_sample(population, sample_size, seed)
