"""Text and array column expressions whose cost is linear in the size of the input value."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    floor,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    trim,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BLOCK_CHARS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse ASCII whitespace to single spaces and trim, treating null as empty."""
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return trim(regexp_replace(coalesce(text, lit("")), whitespace_pattern, " "))


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring for each ``(start, end)`` span, given in zero-based code points.

    ``substring`` scans from the start of a string, so it is applied to short blocks of the text.
    """

    def extract_span(blocks: Column, span: Column) -> Column:
        first_block, last_block = (
            floor(span[field] / _BLOCK_CHARS).cast("int") for field in ("start", "end")
        )
        block_text = array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        return substring(
            block_text, span["start"] % _BLOCK_CHARS + 1, span["end"] - span["start"]
        )

    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return let(
        blocks, lambda bound: transform(spans, lambda span: extract_span(bound, span))
    )
