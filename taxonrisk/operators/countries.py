"""Country-level aggregates of threatened species sightings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, min_by, struct, upper

from taxonrisk.domain import SPECIES_KEY, LABEL_COLUMN, get_row_id_columns
from taxonrisk.functions.text import strip
from taxonrisk.operators.joins import lookup_join
from taxonrisk.runtime import materialize


def country_threat_profile(features: DataFrame, sightings: DataFrame) -> DataFrame:
    """Count each country's assessed and threatened species, and threatened ones seen only there.

    Duplicate catalogue names use the label of their first row. Country codes are stripped and
    uppercased, and sightings without one are dropped. Sightings are aggregated before joining, so
    a frequently sighted species contributes only one row per country.
    """
    normalized = sightings.select(
        SPECIES_KEY, upper(strip(col("country"))).alias("country")
    )
    valid = normalized.filter(col(SPECIES_KEY).isNotNull() & (col("country") != ""))
    sighting_counts = materialize(
        valid.groupBy(SPECIES_KEY, "country").agg(count("*").alias("n_sightings"))
    )
    first_label = min_by(LABEL_COLUMN, struct(*get_row_id_columns(features))).alias(
        LABEL_COLUMN
    )
    single_country_flags = sighting_counts.groupBy(SPECIES_KEY).agg(
        (count("*") == 1).alias("confined")
    )
    species = single_country_flags.join(
        features.groupBy(SPECIES_KEY).agg(first_label), SPECIES_KEY
    )
    return (
        lookup_join(sighting_counts, species, SPECIES_KEY, "inner")
        .groupBy("country")
        .agg(
            F.sum("n_sightings").alias("n_sightings"),
            count("*").alias("n_species"),
            F.sum(LABEL_COLUMN).alias("n_threatened"),
            avg(LABEL_COLUMN).alias("threatened_rate"),
            count_if((col(LABEL_COLUMN) == 1) & col("confined")).alias(
                "n_threatened_only_here"
            ),
        )
    )
