"""Reader for delimited UTF-8 files that resolves columns from each file's own header.

Quoted fields may contain separators, line breaks and doubled quotes. Backslashes, and quotes inside
unquoted fields, are treated as literals. Empty lines and a byte order mark (BOM) are ignored.

Spark's CSV reader is unsuitable here: it assumes the same column order for all files, cannot split
files with multiline fields, and does not number records. Instead, column expressions split the text
into blocks, records and fields, which keeps the work in the JVM.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    element_at,
    first,
    greatest,
    lag,
    lead,
    left,
    length,
    lit,
    overlay,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from taxonrisk.functions.text import MISSING_MARKERS, header_key, null_if_missing
from taxonrisk.operators.schema import Synonyms, stack
from taxonrisk.runtime import materialize
from taxonrisk.sources.files import (
    RECORDS_PER_BLOCK,
    FileList,
    FileSet,
    compute_file_splits,
    split_into_blocks,
)
from taxonrisk.sources.headers import has_columns, resolve_header_positions

_QUOTED_TEXT = '(?:[^"]++|"")*+'

# Initial number of bytes to read for a header. The read size grows until the header is complete.
_HEADER_PROBE_BYTES = 1 << 14


def _record_pattern(separator: str) -> str:
    """Build a regex that matches a non-empty record, allowing line breaks in quoted fields."""
    unquoted = r'[^"\r\n]*+'
    quoted = rf'(?<![^{re.escape(separator)}\r\n])"{_QUOTED_TEXT}"?+'
    return rf'(?=[^\r\n]){unquoted}(?:(?:{quoted}|"){unquoted})*+'


def _extract_all(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def _fields(record: Column, separator: str) -> Column:
    """Split a record into fields and unquote them. Most have no quotes and use a plain split."""

    def unquote(field: Column) -> Column:
        pattern = rf'(?s)"({_QUOTED_TEXT})"?(.*)'
        quoted_text = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
        trailing_text = regexp_extract(field, pattern, 2)
        return when(
            field.startswith('"'), concat(quoted_text, trailing_text)
        ).otherwise(field)

    # Leave tabs unescaped to use Java's fast path for single-character splits.
    sep_pattern = re.escape(separator) if separator.isprintable() else separator
    field_pattern = f'{sep_pattern}((?:"{_QUOTED_TEXT}"?+)?+[^{sep_pattern}]*+)'
    parsed_fields = transform(
        _extract_all(concat(lit(separator), record), field_pattern, 1), unquote
    )
    return when(record.contains('"'), parsed_fields).otherwise(
        split(record, sep_pattern)
    )


def _mask_bom(content: Column) -> Column:
    """Replace a leading BOM with newlines, preserving byte offsets."""
    has_bom = substring(content, 1, 3) == lit("\N{BYTE ORDER MARK}".encode())
    return when(has_bom, overlay(content, lit(b"\n\n\n"), 1)).otherwise(content)


def _has_complete_header(text: Column, separator: str) -> Column:
    """Check whether the file prefix ``text`` contains the complete header line."""
    return text.rlike(rf"\A[\r\n]*+{_record_pattern(separator)}[\r\n]")


def _parse_header(files: DataFrame, separator: str) -> DataFrame:
    """Replace ``content`` with ``text`` and the normalised ``header`` (null if there is none)."""

    def extract_header_line(prefix: Column) -> Column:
        search_text = when(_has_complete_header(prefix, separator), prefix).otherwise(
            col("text")
        )
        return regexp_extract(search_text, _record_pattern(separator), 0)

    def parse_column_names(line: Column) -> Column:
        return when(line != "", transform(_fields(line, separator), header_key))

    # Wrap in a single-element array so the line is extracted once, however often Spark inlines it.
    prefix = array(left("text", lit(_HEADER_PROBE_BYTES)))
    return (
        files.withColumn("text", _mask_bom(col("content")).cast("string"))
        .withColumn(
            "header",
            transform(transform(prefix, extract_header_line), parse_column_names)[0],
        )
        .drop("content")
    )


def _read_headers_from_storage(
    files: FileList, separator: str, suffix: str
) -> DataFrame:
    """Return each stored file's ``path`` and ``header``, reading only enough for the header."""
    header_dfs = []
    pending = files.ending(suffix)
    probe_bytes = _HEADER_PROBE_BYTES
    while not header_dfs or not pending.isEmpty():
        is_complete = (col("size") <= probe_bytes) | _has_complete_header(
            col("text"), separator
        )
        probes = _parse_header(files.read_heads(pending, probe_bytes), separator)
        probes = materialize(
            probes.select(*pending.columns, "header", is_complete.alias("complete"))
        )
        header_dfs.append(probes.filter("complete").select("path", "header"))
        pending = probes.filter("NOT complete").select(pending.columns)
        probe_bytes = 16 * probe_bytes
    return stack(header_dfs)


def _split_content() -> Column:
    return when(col("start") == 0, _mask_bom(col("content"))).otherwise(col("content"))


def _compute_record_aligned_splits(large_files: FileList, separator: str) -> DataFrame:
    """Split large files on record boundaries and compute each split's record offset.

    A task starting mid-file cannot tell whether it is inside a quoted field, so it summarises its
    split for both cases. Window functions over these small summaries resolve the quote state.
    """
    splits = compute_file_splits(
        large_files.listing, lit(0), col("size"), lit(large_files.span_bytes)
    )

    def extract_records(prefix: str) -> Column:
        """Extract records, decoding as Latin-1 so character offsets match byte offsets.

        An unclosed quote consumes the appended sentinel line.
        """
        text = concat(lit(prefix), decode(_split_content(), "ISO-8859-1"), lit("\nend"))
        return _extract_all(text, _record_pattern(separator))

    def summarise_split(records: Column) -> Column:
        ends_quoted = (element_at(records, -1) != "end").cast("int")
        count = size(records) - 1 + ends_quoted
        first_length = length(records[0]).alias("first_length")
        return struct(
            ends_quoted.alias("ends_quoted"), count.alias("records"), first_length
        )

    summaries = large_files.read_spans(splits, whole_lines=True).select(
        *large_files.listing.columns,
        "start",
        "end",
        transform(
            array(extract_records(""), extract_records('"')), summarise_split
        ).alias("summary"),
    )
    unquoted = col("summary")[0]
    quoted = col("summary")[1]

    # If both cases end in the same quote state, it is known. Later splits preserve or toggle it.
    file_window = Window.partitionBy("path").orderBy("end")
    run_window = Window.partitionBy("path", "run").orderBy("end")
    is_unambiguous = unquoted.ends_quoted == quoted.ends_quoted
    resolved_splits = (
        summaries.withColumn("run", count_if(is_unambiguous).over(file_window))
        .withColumn(
            "ends_quoted", F.sum(unquoted.ends_quoted).over(run_window) % 2 == 1
        )
        .withColumn("starts_quoted", lag("ends_quoted", 1, False).over(file_window))
    )

    # A record that crosses a split boundary belongs to the split in which it starts.
    skip_bytes = when(col("starts_quoted"), quoted.first_length - 1).otherwise(0)
    records_started = when(col("starts_quoted"), quoted.records - 1).otherwise(
        unquoted.records
    )
    return (
        resolved_splits.withColumns(
            {"start": col("start") + skip_bytes, "begun": records_started}
        )
        .filter(col("begun") > 0)
        .select(
            "path",
            "location",
            "start",
            coalesce(lead("start").over(file_window), "size").alias("end"),
            (F.sum("begun").over(file_window) - col("begun")).alias("records_before"),
        )
    )


def _read_chunks(files: FileSet, separator: str, suffix: str) -> DataFrame:
    """Read record-aligned chunks as ``path``, ``header``, ``records_before`` and ``text``.

    The header line counts as a record here.
    """
    whole_files = _parse_header(files.whole(suffix), separator)
    chunks = whole_files.select(
        "path", "header", lit(0).cast("long").alias("records_before"), "text"
    )
    large_files = files.large(suffix)
    if large_files is None:
        return chunks
    headers = _read_headers_from_storage(large_files, separator, suffix)
    splits = _compute_record_aligned_splits(large_files, separator).join(
        headers, "path"
    )
    large_file_chunks = large_files.read_spans(splits).withColumn(
        "text", _split_content().cast("string")
    )
    empty_files = headers.filter(col("header").isNull())
    return stack([chunks, large_file_chunks.select(chunks.columns), empty_files])


def read_headers(files: FileSet, separator: str, suffix: str = "") -> DataFrame:
    """Return each file's ``path`` and normalised ``header`` (null if there is no header line)."""
    if isinstance(files, FileList):
        return _read_headers_from_storage(files, separator, suffix)
    return _parse_header(files.whole(suffix), separator).select("path", "header")


def describe_delimited(files: FileSet, separator: str, suffix: str = "") -> DataFrame:
    """Return each file's ``path``, ``header``, ``problem`` (null if readable) and ``n_records``."""
    record_count = F.sum(regexp_count("text", lit(_record_pattern(separator))))
    return (
        _read_chunks(files, separator, suffix)
        .groupBy("path")
        .agg(
            first("header").alias("header"),
            when(first("header").isNull(), "no header line").alias("problem"),
            greatest(record_count - 1, lit(0)).alias("n_records"),
        )
    )


def read_delimited(
    files: FileSet,
    separator: str,
    columns: Synonyms,
    suffix: str = "",
    required: Sequence[str] = (),
    missing: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read records as ``path``, ``row_no`` (1-based per file), ``columns`` and ``positions``.

    Each column maps to its first synonym found in the file's header, and ``positions`` holds the
    matched header positions. Files missing a ``required`` column are skipped. A value is null if it
    matches a ``missing`` marker, or if the field is absent from the record or the file.
    """
    record_regex = _record_pattern(separator)
    block_array = split_into_blocks(
        col("text"), lit(rf"(?:{record_regex}[\r\n]*+){{1,{RECORDS_PER_BLOCK}}}+")
    )
    block = posexplode(when(has_columns(columns, required), block_array)).alias(
        "nth", "block"
    )
    blocks = (
        _read_chunks(files, separator, suffix)
        .withColumn("positions", resolve_header_positions(col("header"), columns))
        .select("path", "positions", "records_before", block)
    )

    def select_fields(fields: Column) -> Column:
        selected_fields = transform(
            "positions", lambda position: try_element_at(fields, position)
        )
        return transform(selected_fields, lambda text: null_if_missing(text, missing))

    records = transform(
        _extract_all(col("block"), record_regex), lambda text: _fields(text, separator)
    )
    row_no = col("records_before") + col("nth") * RECORDS_PER_BLOCK + col("index")
    values = [col("values")[i].alias(name) for i, name in enumerate(columns)]
    return (
        files.balance(blocks)
        .select(
            "*", posexplode(transform(records, select_fields)).alias("index", "values")
        )
        .filter(row_no > 0)
        .select("path", row_no.alias("row_no"), *values, "positions")
    )
