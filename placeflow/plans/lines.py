"""Strict validation of day file lines.

Spark's CSV reader skips blank lines and repairs stray quotes, so it cannot report which lines are malformed or why.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    get,
    inline,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    transform,
    when,
)

from placeflow.functions.text import full_match, number
from placeflow.schemas import PLACE_SCHEMA

# Matches a quoted field (inner quotes doubled), an unquoted field or an empty field, without backtracking.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'
_INTEGER_PATTERN = "-?[0-9]+"
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_DATE_PATTERN = "(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})"


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the header (line 1) of each file."""
    return lines.filter("line_no != 1")


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Add each `line`'s typed fields and a rejection `reason`: 'quote', 'fields', a column name, or null if valid."""
    # Each match is anchored to the end of the previous one, so malformed quoting leaves part of the line unmatched.
    cells = regexp_extract_all(
        concat("line", lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    tokenized = lines.withColumn("_cells", cells).withColumn(
        "_texts", transform("_cells", _unquote)
    )
    raw_fields = {name: get("_texts", index) for index, name in enumerate(PLACE_SCHEMA)}
    parsed = tokenized.withColumns(
        {
            name: _cast_field(raw_fields[name], dtype)
            for name, dtype in PLACE_SCHEMA.items()
        }
    )

    reason = when(array_join("_cells", ",") != col("line"), "quote")
    reason = reason.when(size("_cells") != len(PLACE_SCHEMA), "fields").when(
        col("id").isNull(), "id"
    )
    for name, dtype in PLACE_SCHEMA.items():
        if dtype != "string" and name != "id":
            reason = reason.when(isnull(name) & raw_fields[name].isNotNull(), name)
    # The generator blocks predicate pushdown, which would re-split the line for every field a later filter references.
    return parsed.select(
        *lines.columns, inline(array(struct(reason.alias("reason"), *PLACE_SCHEMA)))
    )


def _unquote(cell: Column) -> Column:
    unescaped = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unescaped)
        .otherwise(cell)
    )


def _cast_field(text: Column, dtype: str) -> Column:
    if dtype == "string":
        return text
    if dtype == "date":
        return when(
            full_match(text, _DATE_PATTERN),
            regexp_replace(text, "(....)-?(..)-?(..)", "$1-$2-$3").try_cast(dtype),
        )
    return number(
        text, _INTEGER_PATTERN if dtype == "bigint" else _DECIMAL_PATTERN, dtype
    )
