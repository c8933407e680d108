"""Detect and redact PII spans in documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    greatest,
    isnull,
    lit,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from taxonrisk.llm.core.corpus import Corpus
from taxonrisk.llm.core.expressions import extract_spans
from taxonrisk.llm.pii.candidates import PII_KINDS, generate_candidates
from taxonrisk.llm.pii.model import SpanModel


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text``, where spans become placeholders like ``[EMAIL]``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and ``by_rule``.
    Every valid rule match is included. Candidates accepted by ``model`` are included unless they
    are contained in another span. Spans are sorted by kind, in ``PII_KINDS`` order, then by start.

    A null text stays null and has no spans. IDs are ignored, so duplicate rows get the same result.
    Other columns pass through, and empty input produces empty output.
    """
    corpus = Corpus(docs, used=["text"])
    accepted = model.judge(
        generate_candidates(corpus.rows.select("row", "text"))
    ).filter("accepted")
    window = Window.partitionBy("row").orderBy(
        "start", desc("end"), desc("margin"), "kind"
    )
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_prev_end = accepted.withColumn("reached", coalesce(prev_max_end, lit(0)))

    is_rule_match = isnull("generator")
    extends_coverage = col("end") > col("reached")
    span = struct("kind", "start", "end", is_rule_match.alias("by_rule")).alias("span")
    ranked_span = struct(array_position(lit(list(PII_KINDS)), col("kind")), span)
    redaction = when(extends_coverage, struct("reached", "start", "end", "kind"))
    spans_by_row = (
        with_prev_end.filter(is_rule_match | extends_coverage)
        .groupBy("row")
        .agg(
            sort_array(collect_list(ranked_span))["span"].alias("spans"),
            sort_array(collect_list(redaction)).alias("cuts"),
        )
    )
    return corpus.restore(
        corpus.rows.join(spans_by_row, "row", "left"),
        pii_spans=coalesce("spans", array()),
        redacted_text=when(isnull("cuts"), col("text")).otherwise(_redact_text()),
    )


def _redact_text() -> Column:
    """Redact the ``cuts`` spans in ``text``. ``reached`` is the maximum end of preceding spans."""

    def get_preceding_gap(redaction: Column) -> Column:
        end = greatest(redaction["reached"], redaction["start"])
        return struct(redaction["reached"].alias("start"), end.alias("end"))

    def append_placeholder(gap_text: Column, redaction: Column) -> Column:
        return concat(gap_text, lit("["), upper(redaction["kind"]), lit("]"))

    gaps = extract_spans(col("text"), transform("cuts", get_preceding_gap))
    segments = zip_with(gaps, "cuts", append_placeholder)
    return concat(array_join(segments, ""), substr("text", array_max("cuts.end") + 1))
