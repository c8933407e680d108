"""Column names and domain constants shared by all jobs."""

from pyspark.sql import DataFrame

SPECIES_KEY = "scientific_name_clean"
LABEL_COLUMN = "threatened"
UNKNOWN = "Unknown"
SEED = 42

TAXON_LEVELS = ("class", "order", "family", "genus")

# Conservation categories used for analysis and modelling, in order of increasing risk.
CATEGORY_NAMES = {
    "LC": "Least Concern",
    "NT": "Near Threatened",
    "VU": "Vulnerable",
    "EN": "Endangered",
    "CR": "Critically Endangered",
}
MODELLED_CATEGORIES = tuple(CATEGORY_NAMES)
THREATENED_CATEGORIES = ("VU", "EN", "CR")
DATA_DEFICIENT = "DD"

THREATENED_STATUS = "Threatened"
NOT_THREATENED_STATUS = "Not threatened"
STATUSES = (THREATENED_STATUS, NOT_THREATENED_STATUS)


class InputError(ValueError):
    """Raised when a job's input is missing or invalid."""


def get_row_id_columns(df: DataFrame, required: bool = True) -> list[str]:
    """Return the columns that identify a catalogue row and define the catalogue's sort order.

    Catalogue tables use ``row_id``; catalogues read from files use ``path`` and ``row_no``.
    """
    for columns in (["path", "row_no"], ["row_id"]):
        if set(columns) <= set(df.columns):
            return columns
    if required:
        raise InputError("rows need either a row_id column or both path and row_no")
    return []
