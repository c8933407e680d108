"""Reports on threat rates by taxonomic group.

Each report aggregates the feature table once by taxon. Partial aggregation limits skew: each task
emits one row even for a very large class. Rankings and drill-downs use those totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    row_number,
)

from taxonrisk.domain import LABEL_COLUMN, MODELLED_CATEGORIES, TAXON_LEVELS, UNKNOWN
from taxonrisk.functions.categories import fill_unknown_taxon
from taxonrisk.operators.joins import lookup_join
from taxonrisk.operators.ordering import with_global_row_number
from taxonrisk.operators.overview import counts_by_category, explode_category_counts
from taxonrisk.runtime import materialize

RANKED_LEVELS = ("class", "order")
MIN_GROUP_SIZE = 50
SELECTABLE_GROUP_SIZES = range(10, 501, 10)


def _taxon_totals(features: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Aggregate to one row per level and non-null taxon. Spark prunes unused aggregates."""
    passthrough_columns = ["scientific_name", "category_final", LABEL_COLUMN]
    taxa = features.select(
        *passthrough_columns, *[col(f"{level}_final").alias(level) for level in levels]
    )
    rate = F.sum(LABEL_COLUMN) / count("*")
    return (
        taxa.unpivot(passthrough_columns, list(levels), "taxon_level", "taxon")
        .filter(col("taxon").isNotNull())
        .groupBy("taxon_level", "taxon")
        .agg(
            count("scientific_name").alias("n_species"),
            count("*").alias("n_rows"),
            F.sum(LABEL_COLUMN).alias("n_threatened"),
            rate.alias("threatened_rate"),
            (100 * rate).alias("threatened_pct"),
            counts_by_category().alias("by_category"),
        )
    )


def _top_n_per_group(
    groups: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    top: int,
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by, "taxon")
    )
    return groups.withColumn("rank", rank).filter(col("rank") <= top)


def _rank_by_threat_rate(
    groups: DataFrame, partition_by: Sequence[str], top: int
) -> DataFrame:
    known_taxa = groups.filter(col("taxon") != UNKNOWN)
    return _top_n_per_group(
        known_taxa, partition_by, [desc("threatened_rate"), desc("n_species")], top
    )


def group_threat_rates(
    features: DataFrame, levels: Sequence[str] = TAXON_LEVELS
) -> DataFrame:
    """Return the counts and threatened rate for each taxon.

    ``n_species`` excludes rows with a null scientific name, whereas the rate uses all ``n_rows``.
    """
    return _taxon_totals(features, levels).drop("threatened_pct", "by_category")


def status_by_top_class(features: DataFrame, top: int = 10) -> DataFrame:
    """Return the share of each category within the ``top`` largest classes."""
    top_classes = _top_n_per_group(
        _taxon_totals(features, ["class"]), ["taxon_level"], [desc("n_rows")], top
    )
    shares = [
        (col("by_category")[i] / col("n_rows")).alias(f"share_{code.lower()}")
        for i, code in enumerate(MODELLED_CATEGORIES)
    ]
    return top_classes.select(
        "rank", col("taxon").alias("class_final"), "n_rows", *shares
    )


def top_threatened_orders(
    features: DataFrame, min_species: int = MIN_GROUP_SIZE, top: int = 15
) -> DataFrame:
    """Return the ``top`` orders by threatened rate among those with ``n_species >= min_species``."""
    orders = _taxon_totals(features, ["order"]).filter(col("n_species") >= min_species)
    return _top_n_per_group(
        orders, ["taxon_level"], [desc("threatened_rate")], top
    ).select("rank", col("taxon").alias("order_final"), "n_species", "threatened_rate")


def top_threatened_groups(
    features: DataFrame,
    levels: Sequence[str] = RANKED_LEVELS,
    min_species: int = MIN_GROUP_SIZE,
    top: int = 20,
) -> DataFrame:
    """Return the ``top`` known taxa per level by threatened rate, larger taxa first on ties."""
    groups = _taxon_totals(features, levels).filter(col("n_species") >= min_species)
    return _rank_by_threat_rate(groups, ["taxon_level"], top).select(
        "taxon_level", "rank", "taxon", "n_species", "threatened_rate", "threatened_pct"
    )


def most_threatened_group(
    features: DataFrame,
    levels: Sequence[str] = RANKED_LEVELS,
    min_sizes: Sequence[int] = SELECTABLE_GROUP_SIZES,
) -> DataFrame:
    """Return the top-ranked taxon of :func:`top_threatened_groups` for each minimum group size."""
    eligible = (
        _taxon_totals(features, levels)
        .withColumn("min_species", explode(lit(list(min_sizes))))
        .filter(col("n_species") >= col("min_species"))
    )
    return _rank_by_threat_rate(eligible, ["taxon_level", "min_species"], 1).select(
        "taxon_level", "min_species", "taxon", "n_species", "threatened_pct"
    )


def group_composition(
    features: DataFrame,
    levels: Sequence[str] = RANKED_LEVELS,
    min_species: int = MIN_GROUP_SIZE,
    top: int = 20,
) -> DataFrame:
    """Break down each group of :func:`top_threatened_groups` into the five categories."""
    groups = _taxon_totals(features, levels).filter(col("n_species") >= min_species)
    top_groups = _rank_by_threat_rate(groups, ["taxon_level"], top).select(
        "taxon_level", "taxon", "n_rows", col("by_category").alias("n_species")
    )
    return (
        explode_category_counts(top_groups, "n_species")
        .withColumn("share", col("n_species") / col("n_rows"))
        .drop("n_rows")
    )


def filter_group(features: DataFrame, taxa: dict[str, str]) -> DataFrame:
    """Filter to one group, given as ``{"class": ..., "order": ...}``. Nulls match Unknown."""
    for level, taxon in taxa.items():
        column = col(f"{level}_final")
        features = features.filter(
            (fill_unknown_taxon(column) if taxon == UNKNOWN else column) == taxon
        )
    return features


def taxonomy_domains(features: DataFrame) -> DataFrame:
    """Return the class, order and family options for drill-downs, numbered in sort order.

    Unknown is excluded as a class, and kept as an order or family only if it is the sole option
    under its parent. Numbering runs over distinct combinations of taxa, not over species rows.
    """
    hierarchy = ["class_final", "order_final", "family_final"]
    paths = features.select(
        *[fill_unknown_taxon(col(name)).alias(name) for name in hierarchy]
    )
    paths = materialize(paths.filter(col("class_final") != UNKNOWN).distinct())
    classes = with_global_row_number(
        paths.select("class_final").distinct(), hierarchy[:1], "class_no"
    )
    options = lookup_join(paths, classes, "class_final")
    for depth, rank_col in ((1, "order_no"), (2, "family_no")):
        parent_window = Window.partitionBy(*hierarchy[:depth])
        is_known = col(hierarchy[depth]) != UNKNOWN
        options = (
            options.withColumn(
                "offered", is_known | ~bool_or(is_known).over(parent_window)
            )
            .filter("offered")
            .withColumn(
                rank_col, dense_rank().over(parent_window.orderBy(hierarchy[depth]))
            )
        )
    return options.select(
        *hierarchy, col("class_no").cast("int"), "order_no", "family_no"
    )
