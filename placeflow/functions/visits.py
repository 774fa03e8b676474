"""Expressions for a place's visit profile: an array of 24 visit levels, one per local hour."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    coalesce,
    expr,
    get,
    lit,
    sequence,
    size,
    split,
    substring_index,
    transform,
    when,
)

from placeflow.functions.text import full_match
from placeflow.functions.values import evaluate_once
from placeflow.schemas import HOURS

# Hours in each day part. Saved models were trained with hour 21 in two day parts and hour 16 in none.
DAY_PARTS = {
    "breakfast": (6, 7, 8, 9, 10),
    "lunch": (11, 12, 13, 14, 15),
    "dinner": (17, 18, 19, 20, 21),
    "late_night": (21, 22, 23, 0, 1),
    "over_night": (2, 3, 4, 5),
}

_WHITESPACE = r"[ \t\r\n]*+"
_NUMBER = rf"{_WHITESPACE}-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+{_WHITESPACE}"
_PROFILE = (
    rf"{_WHITESPACE}\[{_NUMBER}(?:,{_NUMBER}){{{len(HOURS) - 1}}}+\]{_WHITESPACE}"
)


def parse_profile(text: Column | str) -> Column:
    """Parse a JSON array of exactly 24 numbers as doubles, returning null for any other input.

    The syntax is validated with a regex because `from_json` also accepts NaN, quoted numbers and trailing text.
    """
    items = split(substring_index(substring_index(text, "[", -1), "]", 1), ",")
    return when(full_match(text, _PROFILE), items.cast("array<double>"))


def fits_smallint(profile: Column) -> Column:
    """Check that the profile is non-null and all its values fit in a smallint after truncation."""
    return coalesce(
        (array_min(profile) > -32769) & (array_max(profile) < 32768), lit(False)
    )


def visit_levels(profile: Column) -> Column:
    """Cast the profile to smallints, falling back to all zeros if it is null or out of range."""
    return (
        when(fits_smallint(profile), profile)
        .otherwise(zero_profile())
        .cast("array<smallint>")
    )


def zero_profile() -> Column:
    return array_repeat(lit(0.0), len(HOURS))


def day_part_sums(levels_column: str) -> dict[str, Column]:
    """Sum the visit levels in `levels_column` for each day part.

    With explicit additions, codegen would fuse the sums, parsing and labelling into a method too large for the JVM
    to compile.
    """
    return {
        day_part: expr(
            f"aggregate(array{hours}, 0, (total, hour) -> total + {levels_column}[hour])"
        )
        for day_part, hours in DAY_PARTS.items()
    }


def known_slots(bars: Column) -> Column:
    """Return the zero-based indices of the non-null bars."""
    return F.filter(
        sequence(lit(0), lit(len(HOURS) - 1)), lambda slot: bars[slot].isNotNull()
    )


def interpolate_gaps(bars: Column) -> Column:
    """Fill null bars by linear interpolation. Leading and trailing nulls take the nearest non-null value."""

    def interpolate(slot: Column, left: Column, right: Column) -> Column:
        slope = (bars[right] - bars[left]) / (right - left)
        return coalesce(slope * (slot - left) + bars[left], bars[left], bars[right])

    def impute_slot(slot: Column, valid_slots: Column) -> Column:
        num_preceding = size(
            F.filter(valid_slots, lambda valid_slot: valid_slot < slot)
        )
        return evaluate_once(
            num_preceding,
            lambda n: interpolate(slot, get(valid_slots, n - 1), get(valid_slots, n)),
        )

    def fill_nulls(valid_slots: Column) -> Column:
        return transform(
            bars, lambda bar, slot: coalesce(bar, impute_slot(slot, valid_slots))
        )

    return evaluate_once(known_slots(bars), fill_nulls)
