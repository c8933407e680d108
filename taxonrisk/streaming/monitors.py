"""Streaming monitors for incoming sightings and the predictions of deployed models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, date_format, lit, when
from pyspark.sql.streaming import StreamingQuery

from taxonrisk.domain import SPECIES_KEY, LABEL_COLUMN
from taxonrisk.functions.text import name_key
from taxonrisk.operators.joins import lookup_join, bloom_semi_join
from taxonrisk.operators.metrics import labelled_scores, serving_prediction
from taxonrisk.operators.quality import name_keys
from taxonrisk.operators.sightings import has_coordinates
from taxonrisk.runtime import materialize
from taxonrisk.sources.batches import BatchTable
from taxonrisk.streaming.feeds import Feed

# Match statuses in priority order. Each sighting is counted under the first one that applies.
_MATCH_STATUS_COLUMNS = ("n_unlocated", "n_nameless", "n_unmatched", "n_matched")


def _sum_by_month(counts: DataFrame) -> DataFrame:
    return counts.groupBy("event_month").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", *_MATCH_STATUS_COLUMNS)]
    )


def coverage_by_month(occurrences: DataFrame, catalogue_keys: DataFrame) -> DataFrame:
    """Count sightings by event month and by the match status they would have in the feature build.

    Sightings are pre-aggregated by species and month so that frequent species do not skew the join
    with the distinct ``catalogue_keys``. Small batches also avoid shuffling the whole catalogue.
    """
    month = coalesce(date_format("eventdate", "yyyy-MM"), lit("unknown"))
    has_location = has_coordinates(
        col("decimallatitude"), col("decimallongitude")
    ).eqNullSafe(True)
    counts = occurrences.groupBy(
        month.alias("event_month"),
        has_location.alias("located"),
        name_key(col("species")).alias(SPECIES_KEY),
    ).agg(count("*").alias("n_rows"))
    missing_coordinates, missing_name, unmatched, matched = _MATCH_STATUS_COLUMNS
    status = (
        when(~col("located"), missing_coordinates)
        .when(col(SPECIES_KEY).isNull(), missing_name)
        .when(col("known").isNull(), unmatched)
        .otherwise(matched)
    )
    status_counts = {
        name: when(status == name, col("n_rows")).otherwise(0)
        for name in _MATCH_STATUS_COLUMNS
    }
    candidate_keys = bloom_semi_join(
        catalogue_keys, name_keys(occurrences, "species"), SPECIES_KEY
    )
    catalogue_lookup = candidate_keys.withColumn("known", lit(True))
    return _sum_by_month(
        lookup_join(counts, catalogue_lookup, SPECIES_KEY).withColumns(status_counts)
    )


def read_sighting_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly totals across all batches that :func:`start_sighting_coverage` wrote to ``folder``."""
    return _sum_by_month(BatchTable(spark, f"{folder}/results").read())


def start_sighting_coverage(
    occurrences: Feed, catalogue: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append :func:`coverage_by_month` for each micro-batch, using a catalogue snapshot taken at startup."""
    catalogue_keys = materialize(name_keys(catalogue, "scientific_name").distinct())
    table = BatchTable(catalogue.sparkSession, f"{folder}/results")

    def append_coverage(batch_df: DataFrame, batch_id: str) -> None:
        table.add(coverage_by_month(batch_df, catalogue_keys), batch_id)

    return occurrences.start_updating(
        occurrences.rows, append_coverage, folder, interval
    )


def agreement_by_day(score_log: DataFrame) -> DataFrame:
    """Compute how often served predictions match the recorded labels, per model and scoring date."""
    prediction = serving_prediction(col("probability"))
    label = col(LABEL_COLUMN)
    return (
        labelled_scores(score_log)
        .groupBy("model", col("scored_at").cast("date").alias("score_date"))
        .agg(
            count("*").alias("n_scores"),
            count_if(prediction == label).alias("n_agree"),
            count_if(prediction < label).alias("n_missed"),
        )
        .withColumn("agreement_rate", col("n_agree") / col("n_scores"))
    )


def prediction_agreement_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the output table of :func:`start_prediction_agreement` in ``folder``."""
    return BatchTable(spark, f"{folder}/results", ["model", "score_date"])


def start_prediction_agreement(
    score_log: Feed, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the changed rows of :func:`agreement_by_day`. State is one row per model and day."""
    table = prediction_agreement_table(score_log.rows.sparkSession, folder)
    return score_log.start_upserting(
        agreement_by_day(score_log.rows), table, folder, interval
    )
