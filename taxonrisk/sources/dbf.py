"""Reader for Latin-1 dBase III attribute tables, implemented with column expressions.

A file consists of a 32-byte preamble, a 32-byte descriptor per field, a 0x0D terminator, and then
fixed-width records that each start with ``*`` if deleted and with a space otherwise. Latin-1 is a
single-byte encoding, so the bytes are handled as text throughout. A file that is malformed anywhere
yields no records; :func:`describe_dbf` reports the reason.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    btrim,
    coalesce,
    col,
    decode,
    first,
    floor,
    format_string,
    get,
    greatest,
    left,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    struct,
    substring,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
)

from taxonrisk.functions.text import header_key
from taxonrisk.operators.schema import Synonyms
from taxonrisk.runtime import materialize
from taxonrisk.sources.files import (
    RECORDS_PER_BLOCK,
    FileList,
    FileSet,
    compute_file_splits,
    split_into_blocks,
)
from taxonrisk.sources.headers import has_columns, resolve_header_positions

SUFFIX = ".dbf"

# The format stores the header length in two bytes.
_MAX_HEADER_BYTES = 1 << 16

# Field type codes (character, numeric, float, logical, date) and logical value literals.
_FIELD_TYPES = ("C", "N", "F", "L", "D")
_TRUE_CHARS = ("T", "t", "Y", "y")
_FALSE_CHARS = ("F", "f", "N", "n")


def _decode_little_endian(text: Column, offset: int, size: int) -> Column:
    byte_values = [
        F.ascii(substring(text, offset + i + 1, 1)).cast("long") for i in range(size)
    ]
    return sum(
        (byte * 256**i for i, byte in enumerate(byte_values[1:], 1)), byte_values[0]
    )


def _chunk_pattern(length: Column) -> Column:
    """Build a regex that matches the next ``length`` characters, or the remainder if shorter."""
    return format_string("(?s).{1,%d}+", length)


def _split_fixed_width(text: Column, length: Column) -> Column:
    return regexp_extract_all(text, _chunk_pattern(length), 0)


def _decode_latin1(column_name: str) -> Column:
    return decode(column_name, "ISO-8859-1")


def _parse_header(files: DataFrame) -> DataFrame:
    """Add ``fields``, ``record_length``, the body offsets and any header error as ``problem``."""
    text, widths = col("text"), col("widths")
    body_start = col("body_start")
    record_length = col("record_length")

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0), lambda acc, x: acc + x)

    def parse_descriptor(descriptor: Column, index: Column) -> Column:
        name = substring_index(substring(descriptor, 1, 11), "\0", 1)
        return struct(
            header_key(name).alias("name"),
            substring(descriptor, 12, 1).alias("type"),
            (array_sum(F.slice(widths, 1, index)) + 2).alias("start"),
            get(widths, index).alias("width"),
        )

    field_list = regexp_extract(
        left(text, body_start), r"(?s)\A.{32}((?:[^\r].{31})*+)\r", 1
    )
    unknown_types = array_except("fields.type", lit(list(_FIELD_TYPES)))
    header_error = (
        when(col("size") < 32, "shorter than a dBase header")
        .when(F.size("fields") == 0, "no dBase field list")
        .when(F.size(unknown_types) > 0, "a field is of unknown type")
        .when(
            array_sum(widths) + 1 != record_length,
            "field widths do not add up to the record length",
        )
        .when(col("size") < col("body_end"), "cut short")
    )
    preamble = {
        "n_declared": _decode_little_endian(text, 4, 4),
        "body_start": _decode_little_endian(text, 8, 2),
        "record_length": _decode_little_endian(text, 10, 2),
    }
    body_end = body_start + col("n_declared") * record_length
    return (
        files.withColumn("text", _decode_latin1("content"))
        .withColumns(preamble)
        .withColumns(
            {
                "descriptors": _split_fixed_width(field_list, lit(32)),
                "body_end": body_end,
            }
        )
        .withColumn(
            "widths", transform("descriptors", lambda d: F.ascii(substring(d, 17, 1)))
        )
        .withColumn("fields", transform("descriptors", parse_descriptor))
        .withColumn("problem", header_error)
    )


def _extract_deletion_flags(body: Column) -> Column:
    """Extract the deletion flag (first character) of each record in ``body``."""
    return regexp_replace(
        body, format_string("(?s)(.).{%d}", col("record_length") - 1), "$1"
    )


def _validate_deletion_flags(flags: Column) -> Column:
    return when(flags.rlike("[^ *]"), "a record is marked neither live nor deleted")


def _read_large_file_chunks(large_files: FileList) -> DataFrame:
    """Read large files for :func:`_read_chunks` in two passes: validate all records, then load."""
    record_length = col("record_length")
    split_bytes = (
        greatest(floor(large_files.span_bytes / record_length), lit(1)) * record_length
    )

    def read_bodies(layouts: DataFrame) -> DataFrame:
        valid_layouts = layouts.filter(col("problem").isNull())
        splits = compute_file_splits(
            valid_layouts, col("body_start"), col("body_end"), split_bytes
        )
        return large_files.read_spans(splits).withColumn(
            "body", _decode_latin1("content")
        )

    layouts = _parse_header(
        large_files.read_heads(large_files.listing, _MAX_HEADER_BYTES)
    ).select(
        "path",
        "location",
        "fields",
        "record_length",
        "body_start",
        "body_end",
        "problem",
    )
    body_error = F.max(
        _validate_deletion_flags(_extract_deletion_flags(col("body")))
    ).alias("damage")
    joined = layouts.join(
        read_bodies(layouts).groupBy("path").agg(body_error), "path", "left"
    )
    validated = materialize(joined.withColumn("problem", coalesce("problem", "damage")))
    record_offset = ((col("start") - col("body_start")) / record_length).cast("long")
    return validated.unionByName(
        read_bodies(validated).withColumn("records_before", record_offset), True
    )


def _read_chunks(files: FileSet) -> DataFrame:
    """Return one or more rows per file: its layout, ``problem`` and a record-aligned ``body``."""
    columns = ["path", "fields", "record_length", "problem", "records_before", "body"]
    body = substring("text", col("body_start") + 1, col("body_end") - col("body_start"))
    error = coalesce(
        "problem", _validate_deletion_flags(_extract_deletion_flags(col("body")))
    )
    chunks = (
        _parse_header(files.whole(SUFFIX))
        .withColumn("body", when(col("problem").isNull(), body))
        .withColumns({"problem": error, "records_before": lit(0).cast("long")})
        .select(columns)
    )
    large_files = files.large(SUFFIX)
    if large_files is None:
        return chunks
    return chunks.union(_read_large_file_chunks(large_files).select(columns))


def _parse_field(record: Column, field: Column) -> Column:
    """Parse a field of ``record`` as text. Blanks are empty for character fields, else null."""
    raw = substring(record, field["start"], field["width"])
    trimmed = trim(raw)
    logical = when(trimmed.isin(*_TRUE_CHARS), "true").when(
        trimmed.isin(*_FALSE_CHARS), "false"
    )
    not_overflowed = btrim(trimmed, lit("*")) != ""
    return (
        when(field["type"] == "C", rtrim(raw))
        .when(field["type"] == "L", logical)
        .when(not_overflowed, trimmed)
    )


def _parse_active_records(
    files: FileSet, chunks: DataFrame, predicate: Column
) -> DataFrame:
    """Parse the non-deleted records in valid chunks that match ``predicate``.

    Returns ``path``, ``record_no``, ``fields`` and their ``values``.
    """
    record_length = col("record_length")
    block_array = split_into_blocks(
        col("body"), _chunk_pattern(record_length * RECORDS_PER_BLOCK)
    )
    blocks = chunks.select(
        "path",
        "fields",
        "record_length",
        "records_before",
        posexplode(when(col("problem").isNull() & predicate, block_array)).alias(
            "nth", "block"
        ),
    )

    def parse_record(record: Column) -> Column:
        return when(
            record.startswith(" "),
            transform("fields", lambda f: _parse_field(record, f)),
        )

    records = transform(_split_fixed_width(col("block"), record_length), parse_record)
    record_no = (
        col("records_before") + col("nth") * RECORDS_PER_BLOCK + col("index") + 1
    )
    return (
        files.balance(blocks)
        .select("*", posexplode(records).alias("index", "values"))
        .filter(col("values").isNotNull())
        .select("path", record_no.alias("record_no"), "fields", "values")
    )


def describe_dbf(files: FileSet) -> DataFrame:
    """Return each file's ``path``, ``header``, ``problem`` (null if readable) and ``n_records``.

    Deleted records are not counted.
    """
    active_count = F.length(replace(_extract_deletion_flags(col("body")), lit("*")))
    return (
        _read_chunks(files)
        .groupBy("path")
        .agg(
            first("fields.name").alias("header"),
            F.max("problem").alias("problem"),
            coalesce(F.sum(active_count), lit(0)).alias("n_records"),
        )
    )


def scan_dbf(files: FileSet) -> DataFrame:
    """Read non-deleted records in long format (one row per field), so all layouts share a schema.

    ``record_no`` is 1-based and counts deleted records.
    """
    field = col("field")
    return (
        _parse_active_records(files, _read_chunks(files), lit(True))
        # With a non-outer explode, Spark would re-parse each header to check that it has fields.
        .select("*", posexplode_outer("fields").alias("index", "field")).select(
            "path",
            "record_no",
            (col("index") + 1).alias("field_no"),
            field["name"].alias("field"),
            field["type"].alias("field_type"),
            get("values", "index").alias("field_value"),
        )
    )


def read_dbf(
    files: FileSet, columns: Synonyms, required: Sequence[str] = ()
) -> DataFrame:
    """Read non-deleted records as ``path``, ``record_no`` and string-typed ``columns``.

    Each column maps to its first synonym found in the file's fields, or is null if none matches.
    Files missing a ``required`` column are skipped.
    """
    chunks = _read_chunks(files).withColumn(
        "positions", resolve_header_positions(col("fields.name"), columns)
    )
    selected_fields = transform(
        "positions", lambda position: try_element_at("fields", position)
    )
    records = _parse_active_records(
        files,
        chunks.withColumn("fields", selected_fields),
        has_columns(columns, required),
    )
    values = col("values")
    return records.select(
        "path", "record_no", *[values[i].alias(n) for i, n in enumerate(columns)]
    )
