"""Summary statistics for the feature table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    lit,
    posexplode,
    row_number,
)

from taxonrisk.domain import LABEL_COLUMN, MODELLED_CATEGORIES
from taxonrisk.functions.categories import category_label, fill_unknown_taxon
from taxonrisk.functions.display import format_with_commas, percent_text


def overview_kpis(features: DataFrame) -> DataFrame:
    """Return one row of species, threat, class and range coverage KPIs, with display strings."""
    kpis = features.agg(
        count_distinct("scientific_name").alias("n_species"),
        count_if(col(LABEL_COLUMN) == 1).alias("n_threatened"),
        avg(LABEL_COLUMN).alias("threatened_rate"),
        count_distinct(fill_unknown_taxon(col("class_final"))).alias("n_classes"),
        count_if(col("range_area") > 0).alias("n_with_range"),
    )
    return kpis.withColumns(
        {
            "species_text": format_with_commas(col("n_species")),
            "threatened_text": format_with_commas(col("n_threatened")),
            "rate_text": percent_text(col("threatened_rate")),
        }
    )


def counts_by_category(condition: Column | bool = True) -> Column:
    """Count rows matching ``condition`` per modelled category, as an array in category order."""
    category = col("category_final")
    return array(
        *[count_if((category == code) & condition) for code in MODELLED_CATEGORIES]
    )


def explode_category_counts(df: DataFrame, *count_cols: str) -> DataFrame:
    """Explode the :func:`counts_by_category` arrays in ``count_cols`` into five rows per group.

    Empty categories still get a row. ``category_final``, ``ordinal`` and ``category_label`` are
    added before the count columns.
    """
    other_cols = [name for name in df.columns if name not in count_cols]
    codes = posexplode(lit(list(MODELLED_CATEGORIES))).alias("index", "category_final")
    return df.select("*", codes).select(
        *other_cols,
        "category_final",
        (col("index") + 1).alias("ordinal"),
        category_label(col("category_final")).alias("category_label"),
        *[get(name, "index").alias(name) for name in count_cols],
    )


def category_distribution(features: DataFrame) -> DataFrame:
    """Count the species in each of the five categories, labelled and ordered by risk."""
    return explode_category_counts(
        features.agg(counts_by_category().alias("n_species")), "n_species"
    )


def value_counts(
    features: DataFrame, columns: Sequence[str] = ("category_final", LABEL_COLUMN)
) -> DataFrame:
    """Count the non-null values of each categorical column and rank them by frequency."""
    string_values = features.select(*[col(name).cast("string") for name in columns])
    rank_window = Window.partitionBy("column_name").orderBy(
        desc("n_rows"), "column_value"
    )
    return (
        string_values.unpivot([], list(columns), "column_name", "column_value")
        .filter(col("column_value").isNotNull())
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("n_rows"))
        .withColumn("rank", row_number().over(rank_window))
    )
