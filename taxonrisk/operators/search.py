"""Substring search over species' scientific and common names.

Matching is literal and case-insensitive. Accents and internal whitespace are significant, and a
match never spans both names.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    dense_rank,
    explode,
    explode_outer,
    left,
    lit,
    lower,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)

from taxonrisk.domain import get_row_id_columns
from taxonrisk.functions.display import display_name
from taxonrisk.functions.text import strip_and_lower
from taxonrisk.operators.joins import find_salt, lookup_join, bloom_semi_join
from taxonrisk.runtime import materialize, get_parallelism

MAX_HITS_PER_SEARCH = 30

# A query is keyed on its anchor: its longest prefix with one of these lengths, or with a multiple
# of the last.
_ANCHOR_LENGTHS = (1, 4, 8, 16, 64)

# Number of hash buckets for anchors. Each holds at most 64 lengths, regardless of the queries.
_ANCHOR_BUCKETS = 1 << 18

_NAME_COLUMNS = ("scientific_name", "main_common_name")


def with_display_name(features: DataFrame) -> DataFrame:
    """Add ``display_name``, and a null ``main_common_name`` if that column is missing."""
    if "main_common_name" not in features.columns:
        features = features.withColumn("main_common_name", lit(None).cast("string"))
    return features.withColumn("display_name", display_name(*map(col, _NAME_COLUMNS)))


def search_names(features: DataFrame, query: str) -> DataFrame:
    """Return rows where either name contains ``query``. A blank query matches nothing."""
    text = strip_and_lower(lit(query))
    in_scientific, in_common = (lower(name).contains(text) for name in _NAME_COLUMNS)
    return with_display_name(features).filter(
        (text != "") & (in_scientific | in_common)
    )


def _anchor_lengths(text_col: str) -> Column:
    """Return all anchor lengths up to the length of the string in ``text_col``."""
    *short_lengths, step = _ANCHOR_LENGTHS
    multiples = sequence(lit(0), F.length(text_col), lit(step))
    lengths = concat(lit(short_lengths), multiples)
    return F.filter(lengths, lambda length: length.between(1, F.length(text_col)))


def _anchor_bucket(anchor: Column) -> Column:
    return pmod(xxhash64(anchor), lit(_ANCHOR_BUCKETS))


def _candidate_substrings(species: DataFrame, queries: DataFrame) -> DataFrame:
    """Return one row per occurrence of a query in ``names``, possibly with false positives.

    Names are exploded only into anchors. A broadcast index gives the lengths of the queries that
    start with each anchor, and a Bloom filter prunes the substrings of those lengths. Neither
    lookup needs a shuffle.
    """
    anchored_queries = queries.withColumn("length", array_max(_anchor_lengths("text")))
    anchor_index = anchored_queries.groupBy(
        _anchor_bucket(left("text", "length")).alias("slot")
    ).agg(
        collect_set((F.length("text") - col("length")).cast("byte")).alias("overhangs")
    )
    last_start = col("name_length") - col("length") + 1
    substrings = (
        species.withColumn("name", explode_outer("names"))
        .withColumn("name_length", F.length("name"))
        .withColumn("lengths", _anchor_lengths("name"))
        .withColumn("length", explode("lengths"))
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .join(
            broadcast(anchor_index),
            _anchor_bucket(substring("name", "start", "length")) == col("slot"),
        )
        .withColumn("overhang", explode_outer("overhangs"))
        .filter(col("start") + col("overhang") <= last_start)
        .withColumn("text", substring("name", "start", col("length") + col("overhang")))
    )
    return bloom_semi_join(substrings, queries, "text")


def batch_search(
    features: DataFrame, requests: DataFrame, max_hits: int = MAX_HITS_PER_SEARCH
) -> DataFrame:
    """Join each request to the first ``max_hits`` matches of its ``query_text``, in catalogue order.

    Candidate name substrings are equi-joined to the requests to avoid a cross join. Each task keeps
    only its first hits per query before the shuffle, so a query that matches nearly every row does
    not cause skew.
    """
    id_columns = get_row_id_columns(features)
    queries = requests.withColumn("text", strip_and_lower(col("query_text"))).filter(
        col("text") != ""
    )
    names = array(*[lower(coalesce(name, lit(""))) for name in _NAME_COLUMNS]).alias(
        "names"
    )
    species = with_display_name(features).select(*id_columns, "display_name", names)
    # Repartition for parallelism: searching a name is far more expensive than reading it.
    repartitioned = species.repartition(
        get_parallelism(features.sparkSession), *id_columns
    )
    candidates = _candidate_substrings(repartitioned, queries.select("text"))

    # A query can match the same row twice; both matches get the same rank and are deduplicated.
    hit_no = dense_rank().over(Window.partitionBy("text").orderBy(*id_columns))
    top_hits = (
        candidates.select("text", hit_no.alias("hit_no"), *id_columns, "display_name")
        .filter(col("hit_no") <= max_hits)
        .distinct()
    )
    salt = find_salt(queries, "text", ["request_id"])
    return lookup_join(queries, top_hits, "text", "inner", salt).drop("text")


def resolve_chosen_species(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each ``request_id`` with the feature row of the hit matching its ``chosen_label``.

    If several hits have that label, the first is used. Requests with no matching hit are dropped.
    """
    id_columns = get_row_id_columns(features)
    requests_with_label = requests.filter(col("chosen_label").isNotNull())
    chosen_ids = materialize(
        batch_search(
            features,
            requests_with_label.select("request_id", "query_text", "chosen_label"),
        )
        .filter(col("chosen_label") == col("display_name"))
        .groupBy("request_id")
        .agg(F.min(struct(*id_columns)).alias("_row"))
    )
    keyed_features = features.withColumn("_row", struct(*id_columns))
    salt = find_salt(chosen_ids, "_row", ["request_id"])
    return lookup_join(chosen_ids, keyed_features, "_row", "inner", salt).drop("_row")


def species_by_label(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the first feature row whose display name equals each distinct ``chosen_label``."""
    labelled = with_display_name(features).withColumnRenamed(
        "display_name", "chosen_label"
    )
    labels = requests.select("chosen_label").distinct()
    label_window = Window.partitionBy("chosen_label").orderBy(
        *get_row_id_columns(features)
    )
    first_matches = (
        bloom_semi_join(labelled, requests, "chosen_label")
        .withColumn("place", row_number().over(label_window))
        .filter(col("place") == 1)
        .drop("place")
    )
    return first_matches.join(labels, "chosen_label", "left_semi")
