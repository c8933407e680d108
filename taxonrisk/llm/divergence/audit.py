"""Measure vocabulary divergence between the sources of a language and find the terms behind it.

The metric is triangular discrimination, the sum of (p - q)^2 / (p + q) over all terms (Topsøe,
2000). It uses integer arithmetic, so results do not depend on partitioning. Within a source, a
term's probability depends only on its count, so each pair is scored from its contingency table.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    sequence,
    struct,
)

from taxonrisk.llm.core.corpus import IsolatedTable, encode_utf8
from taxonrisk.llm.core.joins import skew_join
from taxonrisk.llm.divergence.levels import build_contingency_tables
from taxonrisk.llm.divergence.terms import count_terms
from taxonrisk.operators.joins import bloom_semi_join
from taxonrisk.operators.ordering import with_global_row_number
from taxonrisk.runtime import Scratch, materialize

# Fixed-point scale for probabilities, small enough that a squared difference fits in 64 bits.
FIXED_POINT_SCALE = 1_000_000_000


@dataclass(frozen=True)
class _DivergenceParams:
    """Additive smoothing: ``smoothing`` is added to the count of every vocabulary term."""

    smoothing: int

    def mass(self, total_count_col: str) -> Column:
        return col(total_count_col) + self.smoothing * col("n_kept")

    def share(self, count: Column, mass_col: str) -> Column:
        scaled = (count + self.smoothing).cast("decimal(20, 0)") * FIXED_POINT_SCALE
        return 1 + call_function("div", scaled, greatest(mass_col, lit(1)))

    def between(self, level: Column, other_level: Column) -> Column:
        return _triangular_discrimination(
            self.share(level, "mass"), self.share(other_level, "other_mass")
        )


def _triangular_discrimination(p: Column, q: Column) -> Column:
    return call_function("div", (p - q) * (p - q), p + q)


def audit_sources(
    docs: DataFrame, min_documents: int = 10, smoothing: int = 2, top_terms: int = 10
) -> DataFrame:
    """Return ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's
    vocabulary holds the terms found in at least ``min_documents`` of its documents. Where ``part``
    is ``pair``, the items are the language's other sources and the value is the divergence over the
    vocabulary. Where it is ``term``, the items are the source's ``top_terms`` most overrepresented
    terms relative to the whole language. Ranks start at 1 and follow descending value, with ties
    broken by the item's UTF-8 bytes.

    A null text, lang or source is treated as empty, and texts are never truncated. A source with no
    terms still gets pair rows, which are 0 if the language's vocabulary is empty. IDs and other
    columns are ignored, and rows are not deduplicated. Empty input produces empty output.
    """
    rows = IsolatedTable(docs, used=["text", "lang", "source"]).rows
    key_cols = (
        coalesce(col(c).cast("string"), lit("")).alias(c) for c in ("lang", "source")
    )
    texts = rows.select(*key_cols, encode_utf8("text").alias("data"))
    params = _DivergenceParams(smoothing)
    source_key = struct("lang", "source").alias("origin")
    with Scratch(docs.sparkSession) as scratch:
        counts = scratch.store(count_terms(texts))
        vocabulary = _build_vocabulary(counts, min_documents, scratch)
        vocab_counts = bloom_semi_join(counts, vocabulary, "term").join(
            vocabulary, ["lang", "term"]
        )
        vocab_counts = scratch.store(
            vocab_counts.select(
                source_key, "term", "term_number", "count", "lang_count"
            )
        )
        groups = scratch.store(
            _build_source_groups(
                texts.select(source_key), vocab_counts, vocabulary, params, scratch
            )
        )
        group_counts = skew_join(vocab_counts, groups, "origin", by=["term"])
        pair_scores = _compute_pairwise_divergence(
            build_contingency_tables(group_counts), groups, params, scratch
        )
        ranked_terms = _rank_items(
            _compute_term_contributions(group_counts, params), "term"
        ).filter(col("rank") <= top_terms)
        return materialize(_rank_items(pair_scores, "pair").unionByName(ranked_terms))


def _build_vocabulary(
    counts: DataFrame, min_documents: int, scratch: Scratch
) -> DataFrame:
    """Filter each language's terms by document frequency and number them by ``lang_count``."""
    totals = counts.groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count"), F.sum("n_documents").alias("n_documents")
    )
    vocabulary = scratch.store(
        totals.filter(col("n_documents") >= min_documents).drop("n_documents")
    )
    return with_global_row_number(
        vocabulary, ["lang", "lang_count", "term"], "term_number"
    )


def _build_source_groups(
    source_keys: DataFrame,
    vocab_counts: DataFrame,
    vocabulary: DataFrame,
    params: _DivergenceParams,
    scratch: Scratch,
) -> DataFrame:
    """Return each source's group ID and smoothed ``mass``, with its language's ID range and mass."""
    counts = source_keys.withColumn("count", lit(0)).unionByName(
        vocab_counts.select("origin", "count")
    )
    sizes = scratch.store(counts.groupBy("origin").agg(F.sum("count").alias("size")))
    numbered = with_global_row_number(
        sizes.select("*", "origin.lang"), ["origin"], "group"
    )
    languages = numbered.groupBy("lang").agg(
        F.min("group").alias("first_group"),
        (F.max("group") + 1).alias("end_group"),
        F.sum("size").alias("lang_size"),
    )
    vocab_sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("n_kept"))
    languages = scratch.store(languages.join(vocab_sizes, "lang", "left").fillna(0))
    return skew_join(numbered, languages, "lang", by=["group"]).select(
        *("origin", "group", "first_group", "end_group", "n_kept"),
        params.mass("size").alias("mass"),
        params.mass("lang_size").alias("lang_mass"),
    )


def _compute_pairwise_divergence(
    contingency_tables: DataFrame,
    groups: DataFrame,
    params: _DivergenceParams,
    scratch: Scratch,
) -> DataFrame:
    """Return the symmetric divergence ``value`` between each source and each other one (``item``)."""
    pair_key = struct("group", "other").alias("pair")
    later_groups = sequence(col("group") + 1, col("end_group") - 1)
    other_groups = groups.selectExpr(
        "group AS other", "origin AS other_origin", "mass AS other_mass"
    )
    pairs = groups.filter("group + 1 < end_group").withColumn(
        "other", explode(later_groups)
    )
    pairs = scratch.store(
        pairs.join(other_groups, "other").withColumn("pair", pair_key)
    )

    cells = scratch.store(
        contingency_tables.select(pair_key, "level", "other_level", "n_terms")
    )
    masses = pairs.select("pair", "mass", "other_mass")
    cell_score = col("n_terms") * params.between(col("level"), col("other_level"))
    cells_by_pair = skew_join(
        cells, masses, "pair", by=["level", "other_level"]
    ).groupBy("pair")
    totals = cells_by_pair.agg(
        F.sum(cell_score).alias("priced"), F.sum("n_terms").alias("n_used")
    )
    zero_cell_score = (col("n_kept") - col("n_used")) * params.between(lit(0), lit(0))
    both_directions = expr(
        "stack(2, origin, other_origin.source, other_origin, origin.source)"
    )
    pair_totals = pairs.join(totals, "pair", "left").fillna(0)
    divergence = (col("priced") + zero_cell_score).alias("value")
    return pair_totals.select(both_directions.alias("origin", "item"), divergence)


def _compute_term_contributions(
    group_counts: DataFrame, params: _DivergenceParams
) -> DataFrame:
    p = params.share(col("count"), "mass")
    q = params.share(col("lang_count"), "lang_mass")
    contribution = _triangular_discrimination(p, q).alias("value")
    return group_counts.filter(p > q).select(
        "origin", col("term").alias("item"), contribution
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    """Rank items per source. Spark applies rank limits map-side, so no source is shuffled in full."""
    rank = row_number().over(
        Window.partitionBy("origin").orderBy(desc("value"), "item")
    )
    return items.select(
        "origin.*", lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
