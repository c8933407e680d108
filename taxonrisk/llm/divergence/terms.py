"""Count terms by language and source."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from taxonrisk.llm.core import arrays

# Lowercases A-Z and maps every non-letter ASCII character to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()

_CHUNK_BYTES = 8 << 20

_TERM_COUNT_SCHEMA = (
    "lang string, source string, term binary, count long, n_documents long"
)


def count_terms(texts: DataFrame) -> DataFrame:
    """Return ``count`` and ``n_documents`` for each ``term`` in ``data``, by lang and source.

    Counts are pre-aggregated map-side, so frequent terms and large sources do not skew the shuffle.
    """
    partial_counts = texts.mapInArrow(
        _count_partition_terms, _TERM_COUNT_SCHEMA
    ).withColumn("term", col("term").cast("string"))
    totals = (F.sum(name).alias(name) for name in ("count", "n_documents"))
    return partial_counts.groupBy("lang", "source", "term").agg(*totals)


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_chunks(batches, _CHUNK_BYTES):
        normalized = [
            text.translate(_NORMALIZATION_TABLE) for text in batch["data"].to_pylist()
        ]
        tokens = pc.split_pattern(pa.array(normalized, pa.binary()), b" ")
        encoded = tokens.values.dictionary_encode()
        term_doc_keys = encoded.indices.to_numpy() * np.int64(len(batch))
        term_doc_keys += pc.list_parent_indices(tokens).to_numpy()
        term_doc_keys.sort()
        offsets = arrays.run_boundaries(term_doc_keys)
        term_idx, doc_idx = np.divmod(term_doc_keys[offsets[:-1]], len(batch))

        # Identify each (lang, source) by the index of its first row in the batch.
        first_row_by_key: dict[tuple[str, str], int] = {}
        source_keys = zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
        first_rows = np.array(
            [first_row_by_key.setdefault(key, i) for i, key in enumerate(source_keys)]
        )
        per_doc_counts = pa.table(
            {"cell": first_rows[doc_idx] << 32 | term_idx, "n": np.diff(offsets)}
        )
        by_cell = per_doc_counts.group_by("cell", use_threads=False)
        cells = by_cell.aggregate([("n", "sum"), ("n", "count")])
        source_idx, term_idx = np.divmod(cells["cell"].to_numpy(), 1 << 32)
        partial_counts = pa.table(
            {
                "lang": batch["lang"].take(source_idx),
                "source": batch["source"].take(source_idx),
                "term": encoded.dictionary.take(term_idx),
                "count": cells["n_sum"],
                "n_documents": cells["n_count"],
            }
        )
        yield from partial_counts.filter(
            pc.not_equal(partial_counts["term"], b"")
        ).to_batches()
