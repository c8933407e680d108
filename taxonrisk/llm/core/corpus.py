"""Helpers for preserving input rows and columns as they pass through an operator."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from taxonrisk.operators.joins import bloom_semi_join
from taxonrisk.operators.schema import require_columns
from taxonrisk.runtime import estimate_input_bytes, materialize

DOCUMENT_COLUMNS = ("doc_id", "text")

_TARGET_PARTITION_BYTES = 8 << 20


class IsolatedTable:
    """A table with all but the ``used`` columns renamed to avoid collisions in an operator."""

    def __init__(self, docs: DataFrame, used: Sequence[str] = DOCUMENT_COLUMNS):
        require_columns(docs, used, "the document table")
        self._names = {
            name if name in used else f"_column_{i}": name
            for i, name in enumerate(docs.columns)
        }
        self.rows = docs.toDF(*self._names)

    def restore(self, df: DataFrame, **result_columns: Column) -> DataFrame:
        """Restore the input columns from ``df``, overwriting or appending ``result_columns``."""
        new_columns = {
            name: value.alias(name) for name, value in result_columns.items()
        }
        restored_columns = [
            new_columns.pop(name.lower(), col(internal_name).alias(name))
            for internal_name, name in self._names.items()
        ]
        return df.select(*restored_columns, *new_columns.values())


class Corpus(IsolatedTable):
    """An :class:`IsolatedTable`, materialised once with a unique surrogate key in ``row``.

    Multi-pass operators refer to documents by this key. It is evenly distributed regardless of the
    ids and texts, and is stable across task retries.
    """

    def __init__(self, docs: DataFrame, used: Sequence[str] = DOCUMENT_COLUMNS):
        super().__init__(docs, used)
        self.rows = materialize(
            self.rows.withColumn("row", monotonically_increasing_id())
        )

    def as_bytes(self) -> DataFrame:
        """Return ``row``, ``doc_id`` and the UTF-8 encoded text as ``data``."""
        return self.rows.select(
            "row", col("doc_id").cast("long"), encode_utf8("text").alias("data")
        )


def encode_utf8(text_column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_column), lit("")).cast("binary")


def join_documents(
    df: DataFrame, documents: DataFrame, on: Sequence[str] = ("row",)
) -> DataFrame:
    """Join a materialised ``df`` to ``documents``, using a Bloom filter to shuffle less text."""
    return df.join(bloom_semi_join(documents, df, "row"), list(on))


def document_sort_key(*tiebreakers: str) -> Column:
    """Build a key that sorts by ``doc_id`` (nulls last), then input order, then ``tiebreakers``."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "row", *tiebreakers)


def coalesce_by_size(df: DataFrame) -> DataFrame:
    """Coalesce a materialised table towards the target partition size for repeated reads."""
    return df.coalesce(estimate_input_bytes(df) // _TARGET_PARTITION_BYTES + 1)
