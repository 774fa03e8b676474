"""String expressions for splitting, trimming and parsing place fields."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    regexp_replace,
    rlike,
    split,
    split_part,
    substring_index,
    when,
)

from placeflow.functions.workers import apply_arrow_udf

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    return coalesce(trim_whitespace(text) == "", lit(True))


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches the regex. Unlike '$', this does not allow a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def number(text: Column, pattern: str, data_type: str) -> Column:
    """Cast a string to a numeric type, returning null if it does not match `pattern` or the cast fails."""
    return when(full_match(text, pattern), text.try_cast(data_type))


def main_category(path: Column | str) -> Column:
    """The second level of a path like 'food > noodles > cold noodles', which the cluster model uses."""
    return trim_whitespace(get(split(path, ">", 3), 1))


def leaf_category(path: Column | str) -> Column:
    """Return the last level of a category path, as displayed on the map."""
    return trim_whitespace(substring_index(path, ">", -1))


def raw_leaf_category(path: Column | str) -> Column:
    """Return the last category level as used by dashboards: split only on ' > ', without trimming."""
    return split_part(path, lit(" > "), lit(-1))


def address_word(address: Column | str, index: int) -> Column:
    """Split an address on every space and return the token at zero-based `index`, or null if out of range."""
    return get(split(address, " ", index + 2), index)


def digits(text: Column | str) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def normalize_name(text: Column | str) -> Column:
    """Normalize a name for matching across listings: apply Unicode NFC, lowercase and remove whitespace."""
    return regexp_replace(
        apply_arrow_udf(_nfc_lowercase, "string", text), f"[{WHITE_SPACE}]+", ""
    )


def _nfc_lowercase(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            text and unicodedata.normalize("NFC", text).lower()
            for text in texts.to_pylist()
        ],
        pa.string(),
    )
