"""Align range records to a common schema and roll them up to one row per species.

The rollup first counts records per species, attribute and value, and then selects each mode. Both
steps use partial aggregation before the shuffle and keep constant state per group, regardless of
how many records or distinct values a species has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    mode,
    posexplode,
    struct,
    when,
)

from taxonrisk.domain import SPECIES_KEY
from taxonrisk.functions.text import name_key, parse_flag, parse_number
from taxonrisk.operators.schema import normalize_columns, resolve_synonyms, stack

# Range record fields and their accepted source headers. dBase truncates column names to ten
# characters, hence "terrestria" and "shape_leng".
RANGE_SYNONYMS = {
    "scientific_name": ("scientific_name", "sci_name"),
    "category": ("category",),
    "class_name": ("class_name", "class"),
    "order_name": ("order_name", "order_"),
    "family_name": ("family_name", "family"),
    "genus_name": ("genus_name", "genus"),
    "presence": ("presence",),
    "origin": ("origin",),
    "seasonal": ("seasonal",),
    "legend": ("legend",),
    "marine": ("marine",),
    "terrestria": ("terrestria",),
    "freshwater": ("freshwater",),
    "range_area": ("range_area", "shape_area"),
    "range_length": ("range_length", "shape_leng", "shape_length"),
    "yrcompiled": ("yrcompiled",),
}
_SUM_COLUMNS = ("range_area", "range_length")
RANGE_NUMERIC_COLUMNS = (*_SUM_COLUMNS, "yrcompiled")

# Habitat flag columns, mapped to their names in the rollup.
HABITATS = {
    "marine": "has_marine",
    "terrestria": "has_terrestrial",
    "freshwater": "has_freshwater",
}

# Attributes aggregated by mode (most frequent value), mapped to their names in the rollup.
MODE_ATTRIBUTES = {
    "scientific_name": "scientific_name_spatial",
    "category": "category_spatial",
    "class_name": "class_spatial",
    "order_name": "order_spatial",
    "family_name": "family_spatial",
    "genus_name": "genus_spatial",
    "legend": "legend",
}
ALL_ATTRIBUTES = tuple(MODE_ATTRIBUTES)
CLASSIFYING_ATTRIBUTES = (
    "category",
    "class_name",
    "order_name",
    "family_name",
    "genus_name",
)


def align_range_source(source: DataFrame, source_name: str) -> DataFrame:
    """Select ``source_file`` and the :data:`RANGE_SYNONYMS` fields as strings, null if missing.

    ``source_name`` is used if the source has no ``source_file`` column. A source without a
    scientific name column has no join key and returns no rows.
    """
    source = normalize_columns(source)
    headers = resolve_synonyms(source.columns, RANGE_SYNONYMS)
    source_file = (
        col("source_file") if "source_file" in source.columns else lit(source_name)
    )
    fields = [
        (col(headers[field]) if field in headers else lit(None))
        .cast("string")
        .alias(field)
        for field in RANGE_SYNONYMS
    ]
    aligned = source.select(source_file.alias("source_file"), *fields)
    return aligned if "scientific_name" in headers else aligned.limit(0)


def parse_range_records(aligned: DataFrame) -> DataFrame:
    """Parse the numeric and flag columns, and insert the join key after ``scientific_name``."""
    parsers = dict.fromkeys(RANGE_NUMERIC_COLUMNS, parse_number) | dict.fromkeys(
        HABITATS, parse_flag
    )
    columns = [
        parsers[c](col(c)).alias(c) if c in parsers else c for c in aligned.columns
    ]
    key_index = aligned.columns.index("scientific_name") + 1
    columns.insert(key_index, name_key(col("scientific_name")).alias(SPECIES_KEY))
    return aligned.select(*columns)


def union_range_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Align, union and parse one or more named sources, without deduplicating."""
    aligned = [align_range_source(source, name) for name, source in sources.items()]
    return parse_range_records(stack(aligned))


def empty_range_records(spark: SparkSession) -> DataFrame:
    """An empty table of range records, for builds that have no range source."""
    return union_range_sources({"none": spark.range(0)})


def _measure_aggs(condition: Column) -> list[Column]:
    """Build the size, count, habitat and year aggregates over records matching ``condition``."""

    def mask_column(name: str) -> Column:
        return when(condition, col(name))

    return [
        *[
            coalesce(F.sum(mask_column(name)), lit(0.0)).alias(name)
            for name in _SUM_COLUMNS
        ],
        count_if(condition).alias("num_spatial_records"),
        *[F.max(mask_column(flag)).alias(name) for flag, name in HABITATS.items()],
        F.max(mask_column("yrcompiled")).alias("yrcompiled"),
    ]


def range_totals(records: DataFrame) -> DataFrame:
    """Compute only the numeric columns of :func:`range_rollup`, in a single shuffle."""
    return (
        records.filter(col(SPECIES_KEY).isNotNull())
        .groupBy(SPECIES_KEY)
        .agg(*_measure_aggs(lit(True)))
    )


def preaggregate_ranges(records: DataFrame) -> DataFrame:
    """Count records per species, attribute and value, skipping null species keys.

    ``attribute`` is an index into :data:`ALL_ATTRIBUTES`. Sizes, habitats and year are aggregated
    only on the rows of the first attribute, to avoid double counting.
    """
    return _group_by_attribute_value(records, ALL_ATTRIBUTES).agg(
        count("*").alias("votes"), *_measure_aggs(col("attribute") == 0)
    )


def _group_by_attribute_value(
    records: DataFrame, attributes: Sequence[str]
) -> GroupedData:
    exploded_attributes = posexplode(array(*attributes)).alias("attribute", "value")
    keyed_records = records.filter(col(SPECIES_KEY).isNotNull())
    return keyed_records.select("*", exploded_attributes).groupBy(
        SPECIES_KEY, "attribute", "value"
    )


def _count_attribute_values(records: DataFrame, attributes: Sequence[str]) -> DataFrame:
    return _group_by_attribute_value(records, attributes).agg(count("*").alias("votes"))


def _merge_measure_aggs() -> list[Column]:
    return [
        *[coalesce(F.sum(c), lit(0.0)).alias(c) for c in _SUM_COLUMNS],
        F.sum("num_spatial_records").alias("num_spatial_records"),
        *[F.max(c).alias(c) for c in (*HABITATS.values(), "yrcompiled")],
    ]


def _mode_sort_key() -> Column:
    """Build a sort key that puts the mode first: count descending, then value ascending."""
    return struct((-col("votes")).alias("lead"), "value")


def _mode_aggs(attributes: Sequence[str]) -> list[Column]:
    candidate = when(col("value").isNotNull(), _mode_sort_key())
    return [
        F.min(when(col("attribute") == i, candidate))["value"].alias(
            MODE_ATTRIBUTES[name]
        )
        for i, name in enumerate(attributes)
    ]


def rollup_range_partials(partials: DataFrame) -> DataFrame:
    """Roll up to one row per species. ``partials`` must be unique by species, attribute and value."""
    return partials.groupBy(SPECIES_KEY).agg(
        *_mode_aggs(ALL_ATTRIBUTES), *_merge_measure_aggs()
    )


def range_rollup(records: DataFrame) -> DataFrame:
    """Compute attribute modes, total size, record count, habitats and latest year per species."""
    return rollup_range_partials(preaggregate_ranges(records))


def running_range_rollup(records: DataFrame) -> DataFrame:
    """Compute :func:`range_rollup` in a single aggregation, as required for streaming.

    The state for each species holds a count for every distinct value of every attribute.
    """
    modes = (
        mode(name, deterministic=True).alias(alias)
        for name, alias in MODE_ATTRIBUTES.items()
    )
    keyed_records = records.filter(col(SPECIES_KEY).isNotNull())
    return keyed_records.groupBy(SPECIES_KEY).agg(*modes, *_measure_aggs(lit(True)))


def attribute_modes(records: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute only the mode columns of :func:`range_rollup` for the given ``attributes``."""
    return (
        _count_attribute_values(records, attributes)
        .groupBy(SPECIES_KEY)
        .agg(*_mode_aggs(attributes))
    )


def range_attribute_conflicts(
    records: DataFrame, attributes: Sequence[str] = CLASSIFYING_ATTRIBUTES
) -> DataFrame:
    """Report conflicting attributes per species, with the mode, its count and whether it tied."""
    smallest_mode = F.min(_mode_sort_key())["value"]
    largest_mode = F.max(struct("votes", "value"))["value"]
    return (
        _count_attribute_values(records, attributes)
        .filter(col("value").isNotNull())
        .groupBy(SPECIES_KEY, "attribute")
        .agg(
            count("*").alias("n_values"),
            F.sum("votes").alias("n_records"),
            smallest_mode.alias("chosen_value"),
            F.max("votes").alias("n_chosen"),
            (smallest_mode != largest_mode).alias("tied"),
        )
        .filter(col("n_values") > 1)
        .withColumn("attribute", get(lit(list(attributes)), "attribute"))
    )
