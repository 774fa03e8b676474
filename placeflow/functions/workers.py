"""Serialize Python helpers by value so Spark workers do not need this package installed."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def pickle_by_value(func: Callable) -> Callable:
    """Register the function's module for pickling by value, so its code is serialized with the tasks that use it."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return func


def apply_arrow_udf(func: Callable, return_type: str, column: Column | str) -> Column:
    """Apply an array-to-array function as an Arrow UDF, evaluating each row only once.

    The functions are deterministic, but marking the UDF nondeterministic stops the optimizer from inlining and
    re-evaluating it in every filter on its result.
    """
    return arrow_udf(pickle_by_value(func), return_type).asNondeterministic()(column)
