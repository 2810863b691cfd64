"""Expressions for cleaning raw text and parsing it into numbers and years."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import is_finite

# Spark's cast also accepts "NaN", "12d" and hexadecimal, which are invalid in these files.
NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
YEAR_PATTERN = r"\A\d{4}(?:\.0)?\z"
SUBSCRIPT_PATTERN = r"\[(\d+)\]"

# Survey sheet notation: the missing-value placeholder and the prefixes for upper and lower bounds.
MISSING_VALUE_TOKEN = "-"
BOUND_MARKERS = ("<", ">")


def to_number(text: Column) -> Column:
    """Parse a finite decimal as a double. Returns null for any other input."""
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & is_finite(number), number)


def to_year(text: Column) -> Column:
    """Parse a year like ``2049`` or ``2049.0`` as an integer. Returns null for any other input."""
    return F.when(text.rlike(YEAR_PATTERN), F.substring(text, 1, 4).try_cast("int"))


def null_if_token(text: Column, token: str) -> Column:
    """Replace text that exactly matches ``token`` with null."""
    return F.when(text != token, text)


def strip_semicolons(text: Column) -> Column:
    """Remove the stray semicolons found in export cells and headers."""
    return F.replace(text, F.lit(";"))


def strip_subscripts(code: Column) -> Column:
    """Remove every ``[digits]`` from an indicator code, without trimming."""
    return F.regexp_replace(code, SUBSCRIPT_PATTERN, "")


def first_subscript(code: Column) -> Column:
    """Return the digits of an indicator code's first ``[digits]``, or null if there is none."""
    return null_if_token(F.regexp_extract(code, SUBSCRIPT_PATTERN, 1), "")


def forecast_value(cell: Column) -> Column:
    """Parse a forecast cell as a number. Returns null if it is not numeric."""
    return to_number(strip_semicolons(cell))


def bound_marker(cell: Column) -> Column:
    """Return a survey cell's leading ``<`` or ``>``, or null if there is none."""
    first_char = F.substring(cell, 1, 1)
    return F.when(first_char.isin(*BOUND_MARKERS), first_char)


def clean_survey_cell(cell: Column) -> Column:
    """Convert the ``-`` placeholder to null, or strip one leading ``<`` or ``>``."""
    has_bound_marker = F.substring(cell, 1, 1).isin(*BOUND_MARKERS)
    return F.when(has_bound_marker, F.substr(cell, F.lit(2))).otherwise(
        null_if_token(cell, MISSING_VALUE_TOKEN)
    )


def survey_reading(cell: Column) -> Column:
    """Parse a survey cell as a number (``>99`` becomes 99). Returns null if it is not numeric."""
    return to_number(clean_survey_cell(cell))


def fold(text: Column) -> Column:
    """Normalize text for comparison by trimming spaces and lowercasing."""
    return F.lower(F.trim(text))


def display_missing(value: Column, text: str) -> Column:
    """Cast a value to string, replacing null with ``text``."""
    return F.coalesce(value.cast("string"), F.lit(text))
