"""Parse and normalize names, numbers, flags and headers from raw text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, translate, when

# Unicode whitespace and the four ASCII separators; by default, Spark's trim only removes U+0020.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}"
    "\N{EN QUAD}\N{EM QUAD}\N{EN SPACE}\N{EM SPACE}\N{THREE-PER-EM SPACE}\N{FOUR-PER-EM SPACE}"
    "\N{SIX-PER-EM SPACE}\N{FIGURE SPACE}\N{PUNCTUATION SPACE}\N{THIN SPACE}\N{HAIR SPACE}"
    "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

# Missing-value placeholders that spreadsheets and data tools write to delimited files.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Habitat flag values that are parsed as true.
TRUE_VALUES = ("true", "1", "yes", "y")
_COMMON_FALSE_VALUES = ("false", "0", "no", "n")

_NUMBER_PATTERN = r"\A *+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|inf) *+\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def strip_and_lower(text: Column) -> Column:
    """Strip and lowercase ``text``."""
    return lower(strip(text))


def name_key(name: Column) -> Column:
    """Strip and lowercase ``name`` to build the join key for all sources. Nulls are preserved."""
    # The explicit condition lets Spark reduce a null check on the key to one on the name and push
    # it down to the scan. Otherwise every join and grouping would recompute the key to check it.
    return when(name.isNotNull(), coalesce(strip_and_lower(name), lit("")))


def is_number(text: Column) -> Column:
    """Return whether ``text`` is a decimal (with optional sign, exponent and padding) or ``inf``.

    A plain cast is too permissive: it also accepts ``nan``, ``1d``, ``2f`` and hexadecimal floats.
    """
    return text.rlike(_NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if :func:`is_number` rejects it."""
    return when(is_number(text), text.try_cast("double"))


def parse_flag(text: Column) -> Column:
    """Return 1 if ``text`` is in :data:`TRUE_VALUES`, ignoring case and padding, otherwise 0."""
    lowercased = lower(text.cast("string"))
    # Compare first: stripping is several times more expensive, and nearly all flags are unpadded.
    return (
        when(lowercased.isin(*_COMMON_FALSE_VALUES), 0)
        .when(lowercased.isin(*TRUE_VALUES) | strip(lowercased).isin(*TRUE_VALUES), 1)
        .otherwise(0)
    )


def null_if_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace values that exactly match one of ``markers`` with null."""
    return when(~text.isin(*markers), text)


def header_key(header: Column) -> Column:
    """Normalize a file header: strip, lowercase and replace spaces with underscores."""
    return translate(strip_and_lower(header), " ", "_")


def normalize_header(header: str) -> str:
    """Normalize a DataFrame column name using the same rules as :func:`header_key`."""
    return header.strip(WHITESPACE).lower().replace(" ", "_")
