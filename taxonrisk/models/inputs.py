"""Classifier input columns and their imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from taxonrisk.domain import LABEL_COLUMN, get_row_id_columns
from taxonrisk.functions.categories import fill_unknown_taxon
from taxonrisk.functions.numeric import log_size, zero_if_missing
from taxonrisk.operators.schema import select_columns

# Model inputs, in feature vector order.
TAXON_INPUTS = ("class_final", "order_final", "family_final")
RANGE_INPUTS = (
    "log_range_area",
    "log_range_length",
    "log_num_spatial_records",
    "has_marine",
    "has_terrestrial",
    "has_freshwater",
    "yrcompiled",
)
SIGHTING_INPUTS = (
    "log_gbif_occurrence_count",
    "log_gbif_country_count",
    "log_gbif_geo_spread",
)
ALL_INPUTS = (*TAXON_INPUTS, *RANGE_INPUTS, *SIGHTING_INPUTS)

# Scenario columns holding the three sighting inputs before the log transform.
_SCENARIO_MEASURES = ("occurrence_count", "country_count", "geo_spread")


def numeric_inputs(features: DataFrame) -> tuple[str, ...]:
    """Return the range inputs, plus the sighting inputs if the table was built with sightings."""
    has_sightings = any(name in features.columns for name in SIGHTING_INPUTS)
    return RANGE_INPUTS + SIGHTING_INPUTS if has_sightings else RANGE_INPUTS


def impute_inputs(df: DataFrame, input_cols: Sequence[str] = ALL_INPUTS) -> DataFrame:
    """Fill null taxa with Unknown and null or NaN numbers with 0. Missing columns count as null."""
    imputed = {}
    for name in input_cols:
        value = col(name) if name in df.columns else lit(None)
        imputed[name] = (
            fill_unknown_taxon(value)
            if name in TAXON_INPUTS
            else zero_if_missing(value)
        )
    return df.withColumns(imputed)


def model_input(features: DataFrame) -> DataFrame:
    """Select the row ID, imputed inputs and label. Raise if an input column is missing."""
    input_cols = (*TAXON_INPUTS, *numeric_inputs(features))
    selected = select_columns(
        features, [*get_row_id_columns(features), *input_cols, LABEL_COLUMN]
    )
    return impute_inputs(selected, input_cols)


def scenario_inputs(scenarios: DataFrame) -> DataFrame:
    """Derive model inputs for hypothetical species. Range sizes must already be log-scaled."""
    log_cols = {
        name: log_size(col(raw))
        for name, raw in zip(SIGHTING_INPUTS, _SCENARIO_MEASURES)
    }
    year = col("yrcompiled").cast("double")
    return impute_inputs(scenarios.withColumns(log_cols | {"yrcompiled": year}))
