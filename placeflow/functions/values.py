"""General-purpose expressions: nested literals, integer division, surrogate keys and deterministic random values."""

import json
import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat_ws,
    cos,
    from_json,
    lit,
    log,
    md5,
    pmod,
    shiftrightunsigned,
    sqrt,
    transform,
    try_divide,
    xxhash64,
)

# Placeholder for a null surrogate key component. Persisted keys depend on this exact string.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def typed_lit(value: list | dict, data_type: str) -> Column:
    """Build a typed nested literal. It is sent to the JVM as one JSON string and constant-folded by the optimizer."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark does no subexpression elimination inside array lambdas."""
    return transform(array(value), func)[0]


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def surrogate_key(*cols: Column) -> Column:
    """Return the MD5 hash of the columns cast to strings and joined with '-'."""
    return md5(
        concat_ws(
            "-", *(coalesce(col.cast("string"), lit(NULL_KEY_PART)) for col in cols)
        )
    )


def deterministic_uniform(*seed_cols: Column) -> Column:
    """Hash `seed_cols` to a uniform value in (0, 1) that is stable across task retries and repartitioning."""
    return (shiftrightunsigned(xxhash64(*seed_cols), 12) + 0.5) / float(1 << 52)


def deterministic_normal(*seed_cols: Column) -> Column:
    """Return a standard normal value determined only by `seed_cols`, using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(deterministic_uniform(*seed_cols, lit("length"))))
    return radius * cos(2 * math.pi * deterministic_uniform(*seed_cols, lit("angle")))


def mean_of(total: Column, count: Column) -> Column:
    """Divide an exact sum by its count as a double (null if the count is 0). Spark's decimal `avg` loses precision."""
    return try_divide(total.cast("double"), count)
