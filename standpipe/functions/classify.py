"""Attributes derived from codes, labels and units by substring matching."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from standpipe.vocabulary import BASE, BOTH_SECTORS, SANITATION, WATER

# Each dict maps a result to the substrings that identify it. The first match wins.
SECTOR_MARKERS = {
    BOTH_SECTORS: ("WS",),
    WATER: ("WI", "FW", "Water"),
    SANITATION: ("SI", "FS", "Sanitation"),
}
ACCESS_LEVEL_MARKERS = {"ALB": ("ALB", "BS"), "SM": ("SM",), BASE: ("Base",)}
HORIZON_MARKERS = {2050: ("2050",), 2030: ("2030",)}
MULTIPLIER_MARKERS = {
    1_000_000: ("million",),
    1_000_000_000: ("billion",),
    1_000: ("thousand",),
}


def first_match(
    text: Column, markers: Mapping[Any, Sequence[str]], default: Any = None
) -> Column:
    """Return the first key in ``markers`` with a case-sensitive substring match in ``text``."""
    matches = [
        F.when(reduce(or_, map(text.contains, substrings)), F.lit(result))
        for result, substrings in markers.items()
    ]
    return F.coalesce(*matches, F.lit(default))


def sector_of(text: Column) -> Column:
    """Derive the sector from a scenario code or indicator label, defaulting to ``Base``."""
    return first_match(text, SECTOR_MARKERS, BASE)


def access_level_of(scenario_code: Column) -> Column:
    """Derive the target access level from a scenario code, defaulting to ``Unknown``."""
    return first_match(scenario_code, ACCESS_LEVEL_MARKERS, "Unknown")


def horizon_of(scenario: Column) -> Column:
    """Return the target year in a scenario label, or null if there is none."""
    return first_match(scenario, HORIZON_MARKERS)


def unit_multiplier(unit: Column) -> Column:
    """Return the multiplier that converts a value in this unit to base units."""
    return first_match(F.lower(unit), MULTIPLIER_MARKERS, 1).cast("bigint")


def fits_sector(
    indicator: Column, scenario_code: Column, keep_combined: bool = False
) -> Column:
    """Check whether an indicator applies to a scenario's sector.

    Exports repeat sanitation indicators under water scenarios and vice versa. Only the baseline
    keeps both, along with combined-sector scenarios if ``keep_combined`` is set.
    """
    sector = sector_of(scenario_code)
    is_applicable = (
        ~indicator.rlike("(?i)water|sanitation")
        | (scenario_code == BASE)
        | indicator.contains(sector)
    )
    return is_applicable | (sector == BOTH_SECTORS) if keep_combined else is_applicable


def is_baseline() -> Column:
    """Check whether a row's scenario, sector and access level are all ``Base``."""
    return (
        (F.col("scenario") == BASE)
        & (F.col("sector") == BASE)
        & (F.col("access_level") == BASE)
    )
