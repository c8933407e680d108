"""Assess document quality with fixed rules first, then by the share of content in its lines."""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    size,
    xxhash64,
)

from taxonrisk.llm.core import arrays
from taxonrisk.llm.core.corpus import IsolatedTable, encode_utf8
from taxonrisk.llm.quality.crf import LineCrf, TaggedLines
from taxonrisk.llm.quality.measures import compute_text_metrics
from taxonrisk.runtime import Scratch, create_small_df

# Prior used before any training: a plain sentence is content, and each non-bias feature is
# evidence of boilerplate.
DEFAULT_LINE_MODEL = LineCrf(
    weights={
        "bias": -3.0,
        "symbols": 7.0,
        "exclamations": 4.0,
        "capitals": 5.0,
        "digits": 4.0,
        "stutter": 8.0,
        "repeats": 1.0,
        "duplicate": 2.0,
        "short": 1.5,
        "unfinished": 2.5,
        "notice": 6.0,
    },
    switch_cost=1.0,
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

MIN_WORDS = 20

_ASSESSMENT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in COUNTS),
        "content_chars long",
        "boilerplate_lines array<int>",
    ]
)

_SEQUENCE_SCHEMA = "draw long, features array<double>, tags array<boolean>"


def assess_quality(
    docs: DataFrame,
    model: LineCrf = DEFAULT_LINE_MODEL,
    min_content_share: float = 0.5,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add the ``COUNTS``, ``base_failed``, ``kept``, ``content_share`` and ``boilerplate_lines``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier one, and
    ``n_repeat_words`` the words in 8-grams that repeat within the text. A text with too few words
    or too many repeats fails outright. Any other is kept if enough of its characters are in lines
    that ``model`` tags as content. Line numbers are zero-based. No shuffle is required.

    A null or blank text has counts of 0 and fails. Rows are assessed independently, regardless of
    IDs or duplicates. Other columns pass through, and empty input produces empty output.
    """
    table = IsolatedTable(docs, used=["text"])
    # Marked nondeterministic only to stop the optimizer duplicating the UDF call in a later filter.
    assess_udf = arrow_udf(
        lambda data: _assess_texts(model, data), _ASSESSMENT_SCHEMA
    ).asNondeterministic()
    assessed = table.rows.withColumn("found", assess_udf(encode_utf8("text")))
    counts = {name: col("found")[name] for name in COUNTS}
    is_repetitive = (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )
    base_failed = (counts["n_words"] < min_words) | is_repetitive
    content_share = col("found.content_chars") / greatest(counts["word_chars"], lit(1))
    return table.restore(
        assessed,
        **counts,
        base_failed=base_failed,
        kept=~base_failed & (content_share >= min_content_share),
        content_share=content_share,
        boilerplate_lines=col("found.boilerplate_lines"),
    )


def _assess_texts(model: LineCrf, texts: pa.Array) -> pa.Array:
    results = []
    for chunk_slice in arrays.chunk_slices(texts):
        metrics = compute_text_metrics(texts[chunk_slice].to_pylist())
        emissions = model.emissions(metrics.features).tolist()
        tag_sequences = (
            model.decode(emissions[start:end])
            for start, end in pairwise(metrics.line_offsets)
        )
        is_boilerplate = np.fromiter(chain.from_iterable(tag_sequences), bool)
        boilerplate_offsets = np.append(0, np.cumsum(is_boilerplate))[
            metrics.line_offsets
        ]
        fields = metrics.counts | {
            "content_chars": arrays.segment_sums(
                metrics.line_chars * ~is_boilerplate, metrics.line_offsets
            ),
            "boilerplate_lines": pa.ListArray.from_arrays(
                boilerplate_offsets, metrics.line_numbers[is_boilerplate]
            ),
        }
        results.append(pa.record_batch(fields).to_struct_array())
    return pa.concat_arrays(results)


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 200_000,
) -> LineCrf:
    """Fit the line model to ``labels``: a ``doc_id`` and its ``quality``, 1 for good and 0 for bad.

    Each example is one document's full line sequence. Up to ``max_documents`` labelled documents
    are sampled by hash, then added in hash order if they fit in the remaining ``max_lines`` budget.

    Where ``labels`` has ``boilerplate_lines``, numbered as in :func:`assess_quality`, these are the
    tags. Otherwise all lines of a bad document are tagged as boilerplate, as are the standard
    notices and duplicate lines of a good one.

    Null labels are ignored, and conflicting labels resolve to bad. Rows are deduplicated, and null
    or short texts are skipped. With no examples, the result equals ``DEFAULT_LINE_MODEL``.
    """
    line_labels = (
        col("boilerplate_lines") if "boilerplate_lines" in labels.columns else lit(None)
    )
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.min("quality").alias("good"),
            F.max(line_labels.cast("array<int>")).alias("marked"),
        )
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    texts = docs.select("doc_id", encode_utf8("text").alias("data")).join(
        broadcast(sampled_labels), "doc_id"
    )
    with Scratch(docs.sparkSession) as scratch:
        keyed_texts = texts.withColumn("draw", xxhash64("data", "doc_id"))
        sequences = scratch.store(
            keyed_texts.mapInArrow(
                _build_training_sequences, _SEQUENCE_SCHEMA
            ).dropDuplicates(["draw"])
        )
        line_counts = (
            sequences.select("draw", size("tags")).orderBy("draw").limit(max_documents)
        )
        selected_keys, remaining_lines = [], max_lines
        for sample_key, n_lines in line_counts.collect():
            if n_lines <= remaining_lines:
                selected_keys.append((sample_key,))
                remaining_lines -= n_lines
        selected_keys_df = broadcast(
            create_small_df(docs.sparkSession, selected_keys, "draw long")
        )
        sample = sequences.join(selected_keys_df, "draw").toArrow().sort_by("draw")
    features, tags = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "tags")
    )
    _, positions = arrays.expand_segments(
        pc.list_value_length(sample["tags"]).to_numpy()
    )
    return DEFAULT_LINE_MODEL.refit(
        TaggedLines(
            features.reshape(-1, len(DEFAULT_LINE_MODEL.weights)), tags, positions
        )
    )


def _build_training_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield tagged line sequences, skipping texts too short for the label to reflect line quality."""
    for batch in arrays.iter_chunks(batches):
        metrics = compute_text_metrics(batch["data"].to_pylist())
        offsets = metrics.line_offsets
        features = DEFAULT_LINE_MODEL.matrix(metrics.features)
        in_bad_doc = np.repeat(batch["good"].to_numpy() == 0, np.diff(offsets))
        tags = in_bad_doc | metrics.features["notice"] | metrics.features["duplicate"]
        for boilerplate_lines, (start, end) in zip(
            batch["marked"].to_pylist(), pairwise(offsets)
        ):
            if boilerplate_lines is not None:
                tags[start:end] = np.isin(
                    metrics.line_numbers[start:end], boilerplate_lines
                )
        sequences = {
            "draw": batch["draw"],
            "features": pa.ListArray.from_arrays(
                offsets * features.shape[1], features.ravel()
            ),
            "tags": pa.ListArray.from_arrays(offsets, tags),
        }
        yield pa.record_batch(sequences).filter(metrics.counts["n_words"] >= MIN_WORDS)
