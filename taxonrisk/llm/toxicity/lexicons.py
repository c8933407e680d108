"""Mine words and stems that are predictive of toxicity."""

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from taxonrisk.llm.toxicity.terms import normalize_texts, explode_terms

STEM_LENGTHS = (4, 5, 6, 7)

# A task flushes its partial counts once it has buffered more than this many distinct words.
_MAX_BUFFERED_WORDS = 400_000

_WILSON_Z_SCORE = 2.0


def mine_predictive_terms(docs: DataFrame, min_precision: float) -> DataFrame:
    """Return every ``term``, of any length, with a ``precision`` of at least ``min_precision``.

    ``docs`` has a ``text`` column and a ``toxic`` probability. A term's precision is the Wilson
    lower bound on the toxic fraction of the documents containing it. All documents are counted.
    """
    partial_counts = docs.select("text", "toxic").mapInArrow(
        _count_document_frequencies, "word string, n long, toxic double"
    )
    word_counts = partial_counts.groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    terms = explode_terms(word_counts, STEM_LENGTHS)
    precision = F.round(_wilson_lower_bound(F.sum("toxic"), F.sum("n")), 9)
    scored_terms = terms.groupBy("term").agg(precision.alias("precision"))
    return scored_terms.filter(col("precision") >= min_precision)


def _wilson_lower_bound(successes: Column, n: Column) -> Column:
    z = _WILSON_Z_SCORE
    return (
        successes + z * z / 2 - z * sqrt(successes * (n - successes) / n + z * z / 4)
    ) / (n + z * z)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count documents per word, bucketed by ``toxic`` rounded to the nearest percent."""
    counts_by_percent: dict[int, Counter] = defaultdict(Counter)
    for batch in batches:
        for text, toxic in zip(
            normalize_texts(batch["text"]), batch["toxic"].to_pylist()
        ):
            counts_by_percent[round(100 * toxic)].update(set(text.split()))
            if sum(map(len, counts_by_percent.values())) > _MAX_BUFFERED_WORDS:
                yield from _flush_counts(counts_by_percent)
    yield from _flush_counts(counts_by_percent)


def _flush_counts(counts_by_percent: dict[int, Counter]) -> Iterator[pa.RecordBatch]:
    while counts_by_percent:
        percent, counter = counts_by_percent.popitem()
        doc_counts = pa.array(counter.values(), pa.int64())
        toxic_counts = doc_counts.to_numpy() * (percent / 100)
        words = pa.array(list(counter), pa.string())
        yield pa.record_batch({"word": words, "n": doc_counts, "toxic": toxic_counts})
