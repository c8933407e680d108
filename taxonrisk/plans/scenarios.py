"""Validate hypothetical species against the what-if form's allowed values and numeric limits."""

import sys
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from taxonrisk.functions.categories import fill_unknown_taxon
from taxonrisk.functions.numeric import zero_if_missing
from taxonrisk.models.inputs import TAXON_INPUTS
from taxonrisk.operators.joins import find_salt, lookup_join
from taxonrisk.operators.schema import select_columns
from taxonrisk.runtime import materialize, run_concurrently
from taxonrisk.sources.tables import write_table

# Inclusive upper bound for each numeric form field. The lower bound is always 0.
FORM_LIMITS = {
    "log_range_area": 12,
    "log_range_length": 15,
    "log_num_spatial_records": 8,
    "yrcompiled": 2030,
    "has_marine": 1,
    "has_terrestrial": 1,
    "has_freshwater": 1,
    "occurrence_count": sys.float_info.max,
    "country_count": sys.float_info.max,
    "geo_spread": sys.float_info.max,
}


def with_validation_errors(scenarios: DataFrame, domains: DataFrame) -> DataFrame:
    """Add the ``taxonomy_fault``, ``bad_numbers`` and ``accepted`` validation columns.

    ``taxonomy_fault`` is the highest taxonomy level with no match in ``domains`` (the
    ``taxonomy_domains`` table). ``bad_numbers`` lists the numeric fields outside ``FORM_LIMITS``.
    As in scoring, null taxa are treated as Unknown and null numeric values as 0.
    """
    taxa = struct(*(fill_unknown_taxon(col(name)).alias(name) for name in TAXON_INPUTS))
    keyed = scenarios.withColumn("_taxa", taxa)
    distinct_taxa = keyed.select("_taxa", "_taxa.*").distinct()
    valid_taxa = materialize(domains)
    level_errors = []
    for depth, name in enumerate(TAXON_INPUTS, start=1):
        level = name.removesuffix("_final")
        join_keys = list(TAXON_INPUTS[:depth])
        valid_prefixes = valid_taxa.select(
            *join_keys, lit(True).alias(level)
        ).distinct()
        distinct_taxa = distinct_taxa.join(valid_prefixes, join_keys, "left")
        level_errors.append(when(isnull(level), level))
    error_lookup = distinct_taxa.select(
        "_taxa", coalesce(*level_errors).alias("taxonomy_fault")
    )

    out_of_bounds = [
        when(~zero_if_missing(col(name)).between(0, limit), name)
        for name, limit in FORM_LIMITS.items()
    ]
    return (
        lookup_join(
            keyed,
            error_lookup,
            "_taxa",
            salt=find_salt(keyed, "_taxa", ["scenario_id"]),
        )
        .withColumn("bad_numbers", nullif(concat_ws(",", *out_of_bounds), lit("")))
        .withColumn("accepted", isnull("taxonomy_fault") & isnull("bad_numbers"))
        .drop("_taxa")
    )


def validate_scenarios(
    scenarios: DataFrame, domains: DataFrame, output_folder: str
) -> DataFrame:
    """Write ``accepted_scenarios`` unchanged and ``rejected_scenarios`` with their errors.

    Returns all scenarios with the columns added by :func:`with_validation_errors`.
    """
    validated = materialize(with_validation_errors(scenarios, domains))
    tables = {
        "accepted_scenarios": select_columns(
            validated.filter("accepted"), scenarios.columns
        ),
        "rejected_scenarios": validated.filter("NOT accepted").drop("accepted"),
    }
    writes = {
        name: partial(write_table, tables[name], output_folder, name) for name in tables
    }
    run_concurrently(scenarios.sparkSession, writes)
    return validated
