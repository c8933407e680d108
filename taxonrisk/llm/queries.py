"""Queries that apply each text operator to a directory of tables, using production settings.

Where an operator returns full texts, its query reduces them to counts and SHA-256 digests, which
are small enough to store and compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from taxonrisk.llm.alignment import links
from taxonrisk.llm.alignment.tokens import TokenizerPair
from taxonrisk.llm.chat.template import ChatTemplate
from taxonrisk.llm.chat.trees import build_reply_chains, format_reply_trees
from taxonrisk.llm.core.corpus import encode_utf8
from taxonrisk.llm.core.expressions import normalize_whitespace
from taxonrisk.llm.decontamination import mark_contamination
from taxonrisk.llm.dedup.byte_strings import remove_repeated_bytes
from taxonrisk.llm.dedup.documents import mark_near_duplicates
from taxonrisk.llm.dedup.exact import mark_exact_duplicates
from taxonrisk.llm.dedup.lines import remove_fuzzy_lines
from taxonrisk.llm.dedup.phrases import remove_repeated_phrases
from taxonrisk.llm.divergence.audit import audit_sources
from taxonrisk.llm.mixing import assign_cyclic_weights, plan_mix, with_word_size
from taxonrisk.llm.pii.candidates import RULES
from taxonrisk.llm.pii.examples import (
    load_calibration_examples,
    generate_synthetic_examples,
)
from taxonrisk.llm.pii.model import train_span_model
from taxonrisk.llm.pii.redaction import find_personal_data
from taxonrisk.llm.quality.rules import COUNTS, assess_quality, train_line_model
from taxonrisk.llm.toxicity.classifier import score_toxicity, train_toxicity_model
from taxonrisk.runtime import materialize
from taxonrisk.sources.tables import read_table

# Mixing weights, assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def _read_document_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest ID in each group as kept."""
    marked = mark_exact_duplicates(
        _read_document_texts(spark, sf_dir).withColumn(
            "text_sha256", sha2(encode_utf8("text"), 256)
        ),
        keep="largest",
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents and mark the smallest ID in each group as kept."""
    marked = mark_near_duplicates(_read_document_texts(spark, sf_dir))
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return marked.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics after removing all repeated 200-byte substrings."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_bytes(_read_document_texts(spark, sf_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def fuzzy_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    return remove_fuzzy_lines(_read_document_texts(spark, sf_dir))


def repeated_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics after removing word 13-grams seen in earlier documents."""
    digest = sha2(normalize_whitespace(col("text")), 256)
    cleaned = remove_repeated_phrases(_read_document_texts(spark, sf_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the leaked items."""
    marked = mark_contamination(
        _read_document_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return marked.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("max_coverage"),
        array_contains("leaks.reparameterised", True).alias("reparameterised"),
        array_join("leaks.item_id", ",").alias("items"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out 20% of labels for evaluation."""
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    texts = _read_document_texts(spark, sf_dir)
    model = train_toxicity_model(
        texts, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(texts, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, content share and whether it passes the quality filter."""
    texts = _read_document_texts(spark, sf_dir)
    assessed = assess_quality(
        texts, train_line_model(texts, read_table(spark, sf_dir, "labels"))
    )
    return assessed.select("doc_id", *COUNTS, "base_failed", "kept", "content_share")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    sized_docs = with_word_size(read_table(spark, sf_dir, "documents"))
    sizes = materialize(sized_docs.select("doc_id", "source", "size"))
    plan = plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts of rule matches per kind."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_rule_spans(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    rule_spans = F.filter("pii_spans", lambda span: span["by_rule"])
    model = train_span_model(
        generate_synthetic_examples(spark), load_calibration_examples(spark)
    )
    return find_personal_data(_read_document_texts(spark, sf_dir), model).select(
        "doc_id",
        *(count_rule_spans(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
        size("pii_spans").cast("long").alias("n_spans"),
    )


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document token alignment and link frequency statistics for two tokenizers."""

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    aligned = links.align_tokenizers(
        _read_document_texts(spark, sf_dir), TokenizerPair.load(), hash_groups
    )
    return aligned.documents.selectExpr(
        "doc_id",
        *links.COUNT_COLUMNS,
        "n_best",
        "count_sum",
        "groups AS groups_sha256",
        "n_unshared",
    )


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each source's divergence from the others and its overrepresented terms, per language."""
    return audit_sources(read_table(spark, sf_dir, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format a table of turns, then parse the output to summarize each conversation."""
    template = ChatTemplate()
    formatted = format_reply_trees(build_reply_chains(turns), template=template)
    masked = template.masked_texts(col("formatted"), col("loss_spans"))
    parsed = formatted.withColumns(
        {"turns": template.parse(col("formatted")), "loss": array_join(masked, "")}
    )
    lines = expr(r"transform(turns, turn -> turn.role || '\n' || turn.text || '\n')")
    return parsed.select(
        col("tree_id").alias("conv_id"),
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
