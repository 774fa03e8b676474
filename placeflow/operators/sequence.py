"""Skew-tolerant window functions.

A plain window sends all rows of a key to one task. Here each skewed key is range-partitioned into slices by its sort
order, the window runs within each slice, and state from preceding slices is joined in from a carry table with one row
per slice. That table has at most `4 * skew.MAX_SLICES` rows regardless of data size, so it is broadcast.
Without skewed keys, the plan is a plain window.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    first,
    get,
    getbit,
    lag,
    last,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
)

from placeflow.functions.values import typed_lit, evaluate_once
from placeflow.operators.dedupe import first_per_key
from placeflow.operators.reuse import materialize
from placeflow.operators.skew import find_skewed_keys, key_hash, slice_count


def descending(column: Column | str) -> Column:
    """Reverse the sort order of an integer column. Unlike negation, this cannot overflow."""
    return bitwise_not(column)


@dataclass(frozen=True)
class Sequence:
    """A DataFrame ordered within each key. Methods add window columns that share a single shuffle.

    `frame` holds the rows with their `_slice` index and the sort columns named in `order`. `heavy` lists the hashes of
    the skewed keys, and `heavy_frame` holds only their rows. `heavy_ties` is true if the rows tied on a single sort
    position exceed the size of a slice.
    """

    frame: DataFrame
    heavy_frame: DataFrame
    keys: list[str]
    order: list[str]
    heavy: list[int]
    heavy_ties: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: list[str],
        order_by: list[Column],
        like: DataFrame | None = None,
        chained: bool = False,
    ) -> Self:
        """Create a sequence partitioned by `keys` and sorted by `order_by`, which must be non-null integers.

        Slice boundaries are sampled from `df`, or from `like`, a cheaper DataFrame with similar keys and sort values.
        Each operation rescans the rows of the skewed keys. Set `chained` when applying several operations to
        materialize those rows first and avoid rereading the source.
        """
        sort_columns = {
            f"_order{index}": column.cast("bigint")
            for index, column in enumerate(order_by)
        }
        skewed_keys = find_skewed_keys(
            df if like is None else like, keys, list(sort_columns.values())
        )
        splits = [
            (key, *start) for key, starts in skewed_keys.items() for start in starts
        ]
        has_skewed_ties = len(set(splits)) < len(splits)
        sequence = cls(
            df, df, keys, list(sort_columns), list(skewed_keys), has_skewed_ties
        )
        slice_index = when(
            sequence._is_heavy(),
            _find_slice_index(array(key_hash(keys), *sort_columns), set(splits)),
        )
        sliced_df = df.withColumns(sort_columns).withColumn(
            "_slice", slice_index.otherwise(0)
        )
        skewed_df = sliced_df.filter(sequence._is_heavy())
        if skewed_keys and chained:
            skewed_df = materialize(skewed_df)
        return replace(sequence, frame=sliced_df, heavy_frame=skewed_df)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop("_slice", *self.order)

    def without_ties(self, tiebreaker: Column) -> Self:
        """Deduplicate rows with the same key and sort position, keeping the first by `tiebreaker`.

        Duplicates are normally detected using the window's own sort. If one position has more rows than a slice should
        hold, they are deduplicated map-side first, at the cost of a second shuffle.
        """
        if self.heavy_ties:
            return self._apply(
                lambda df: first_per_key(df, [*self.keys, *self.order], [tiebreaker])
            )
        window = self._window().orderBy(*self.order, tiebreaker)
        is_duplicate = reduce(
            and_, (col(name).eqNullSafe(lag(name).over(window)) for name in self.order)
        )
        return self._apply(
            lambda df: df.withColumn("_tied", is_duplicate)
            .filter("not _tied")
            .drop("_tied")
        )

    def previous(self, **values: Column) -> Self:
        """Lag each value by one row, giving null for a key's first row. The sort order must have no ties."""
        wrapped = {
            name: F.struct(value.alias("value")) for name, value in values.items()
        }
        return self._extend(
            inside={
                name: lag(struct).over(self._window())
                for name, struct in wrapped.items()
            },
            whole={
                name: max_by(struct, F.struct(*self.order))
                for name, struct in wrapped.items()
            },
            earlier=last,
            combine=lambda inside, carried: coalesce(inside, carried)["value"],
        )

    def last_known(self, **values: Column) -> Self:
        """Forward-fill nulls with the last non-null value. Rows with non-null values must not tie in the sort order."""
        position = F.struct(*self.order)
        return self._extend(
            inside={
                name: last(value, True).over(self._so_far())
                for name, value in values.items()
            },
            whole={
                name: max_by(value, when(value.isNotNull(), position))
                for name, value in values.items()
            },
            earlier=lambda value: last(value, True),
            combine=coalesce,
        )

    def running_sum(self, **values: Column) -> Self:
        """Add inclusive cumulative sums. Values must be non-null and the sort order must have no ties."""
        return self._extend(
            inside={
                name: F.sum(value).over(self._so_far())
                for name, value in values.items()
            },
            whole={name: F.sum(value) for name, value in values.items()},
            earlier=F.sum,
            combine=_add_offset,
        )

    def rank(self, name: str, salt_by: str) -> Self:
        """Add each row's rank within its key: one plus the number of rows that sort strictly before it.

        Rows tied on a boundary get their own odd-numbered slice and share a rank, so salting by `salt_by` is safe.
        """
        salt = when(
            getbit("_slice", lit(0)) == 1,
            pmod(xxhash64(salt_by), lit(slice_count(self.frame))),
        )
        return self._extend(
            inside={name: F.rank().over(self._window(salt)).cast("bigint")},
            whole={name: count("*")},
            earlier=F.sum,
            combine=_add_offset,
        )

    def _extend(
        self, inside: dict, whole: dict, earlier: Callable, combine: Callable
    ) -> Self:
        """Add columns that `combine` the per-slice window expressions in `inside` with state from preceding slices.

        `whole` holds the per-slice aggregates, and `earlier` aggregates those across the preceding slices.
        """
        carry_df = broadcast(self._carry(whole, earlier)) if self.heavy else None
        carried = {
            name: col(f"_carried_{name}") if self.heavy else lit(None)
            for name in inside
        }
        outputs = [
            combine(col(f"_inside_{name}"), carried[name]).alias(name)
            for name in inside
        ]
        # The slice index is the only equi-join key, which is cheap. The range predicate resolves key hash collisions.
        slice_key = col("_address")
        same_slice = (col("_slice") == col("_number")) & self._address().between(
            slice_key, slice_key
        )

        def add_columns(df: DataFrame) -> DataFrame:
            windowed = df.withColumns(
                {f"_inside_{name}": column for name, column in inside.items()}
            )
            return (
                windowed.join(carry_df, same_slice, "left") if self.heavy else windowed
            ).select(*df.columns, *outputs)

        return self._apply(add_columns)

    def _apply(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        skewed_df = transform(self.heavy_frame) if self.heavy else self.heavy_frame
        return replace(self, frame=transform(self.frame), heavy_frame=skewed_df)

    def _carry(self, whole: dict, earlier: Callable) -> DataFrame:
        """Build the carry table: one row per slice of a skewed key, aggregating that key's preceding slices."""
        # The hash gives the window below a partition column even when there are no keys.
        aggregates = {"_hash": first(key_hash(self.keys)), **whole}
        slices = self.heavy_frame.groupBy(*self.keys, "_slice")
        preceding = (
            Window.partitionBy("_hash", *self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return slices.agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        ).select(
            col("_slice").alias("_number"),
            self._address().alias("_address"),
            *(
                earlier(col(name)).over(preceding).alias(f"_carried_{name}")
                for name in whole
            ),
        )

    def _address(self) -> Column:
        return F.struct(*self.keys, "_slice")

    def _is_heavy(self) -> Column:
        return key_hash(self.keys).isin(self.heavy) if self.keys else lit(True)

    def _window(self, *extra_keys: Column) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice", *extra_keys).orderBy(
            *self.order
        )

    def _so_far(self) -> WindowSpec:
        return self._window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _add_offset(inside: Column, carried: Column) -> Column:
    return inside + coalesce(carried, lit(0))


def _find_slice_index(position: Column, splits: set[tuple]) -> Column:
    """Find the slice index of `position` by binary search over the split points.

    The index is even between split points and odd exactly on one. No two keys share an index.
    """
    key_starts = {split[:1] for split in splits}
    # An array with one extra element sorts immediately after the original array.
    bounds = sorted(
        [*splits, *((*split, 0) for split in splits), *key_starts, *key_starts]
    )
    bounds_array = typed_lit(bounds, "array<array<bigint>>")
    steps = typed_lit(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def binary_search(target: Column) -> Column:
        return F.aggregate(
            steps,
            lit(0),
            lambda i, step: when(
                get(bounds_array, i + step - 1) <= target, i + step
            ).otherwise(i),
        )

    return evaluate_once(position, binary_search)
