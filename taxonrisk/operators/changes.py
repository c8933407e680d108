"""Species-level diff between two feature tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from taxonrisk.domain import (
    SPECIES_KEY,
    LABEL_COLUMN,
    MODELLED_CATEGORIES,
    TAXON_LEVELS,
    get_row_id_columns,
)


def _summarize_by_species(features: DataFrame, side: str) -> DataFrame:
    """Return each species' row count and a ``side`` struct of its first row in catalogue order."""
    has_sightings = "gbif_occurrence_count" in features.columns
    attributes = struct(
        col("category_final").alias("category"),
        LABEL_COLUMN,
        array(*(f"{level}_final" for level in TAXON_LEVELS)).alias("taxonomy"),
        "range_area",
        expr("gbif_occurrence_count" if has_sightings else "bigint(NULL)").alias(
            "n_sightings"
        ),
    )
    return (
        features.filter(col(SPECIES_KEY).isNotNull())
        .groupBy(SPECIES_KEY)
        .agg(
            count("*").alias(f"n_rows_{side}"),
            min_by(attributes, struct(*get_row_id_columns(features))).alias(side),
        )
    )


def dataset_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two feature tables, returning one row per species found in either.

    ``change`` is added, removed, uplisted, downlisted or same_category. Each species is compared
    using its first row on each side. Columns that depend on a missing side are null, as is the
    sighting count of a table built without sightings.

    Each side is pre-aggregated map-side to one row per species, and the join adds no shuffle.
    """
    sides = ("old", "new")

    def has_changed(field: str) -> Column:
        in_both = isnotnull("old") & isnotnull("new")
        return when(in_both, ~col("old")[field].eqNullSafe(col("new")[field]))

    categories = lit(list(MODELLED_CATEGORIES))
    old_risk, new_risk = (array_position(categories, col(s)["category"]) for s in sides)
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(new_risk > old_risk, "uplisted")
        .when(new_risk < old_risk, "downlisted")
        .otherwise("same_category")
    )
    return (
        _summarize_by_species(old, "old")
        .join(_summarize_by_species(new, "new"), SPECIES_KEY, "full")
        .select(
            SPECIES_KEY,
            change_type.alias("change"),
            *(
                coalesce(f"n_rows_{side}", lit(0)).alias(f"n_rows_{side}")
                for side in sides
            ),
            *(col(side)["category"].alias(f"category_{side}") for side in sides),
            has_changed(LABEL_COLUMN).alias("label_changed"),
            has_changed("taxonomy").alias("taxonomy_changed"),
            *(
                col(s)[n].alias(f"{n}_{s}")
                for n in ("range_area", "n_sightings")
                for s in sides
            ),
        )
    )
