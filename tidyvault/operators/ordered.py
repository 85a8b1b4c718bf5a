"""Ordered window computations that stay parallel on skewed keys.

A plain window sends all rows of a key, or of the whole table, to a single task. Here the data is
first range-partitioned into slices of equal size, so a hot key spans many slices:

1. An ordinary window computes the running aggregates within each slice.
2. Each key that crosses a slice boundary gets one partial aggregate row per slice. There are at
   most two such rows per slice, regardless of table size.
3. A window over the partial aggregates computes each slice's carry-over from the other slices,
   which is broadcast and merged in.

The rows are shuffled once. The input is also read in three narrow passes (count, sample, partial
aggregates), so it must be deterministic, and should be materialized first if it is expensive.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidyvault.operators.slicing import SLICE, Slices, plan_slices
from tidyvault.session import shuffle_partitions
from tidyvault.sources.parquet import STORAGE_ORDER, count_rows, with_storage_order


@dataclass(frozen=True, eq=False)
class Measure:
    """An aggregate over the rows preceding or following the current row. Nulls are ignored."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def total(value: Column) -> Measure:
    """Return a measure that sums ``value``, yielding 0 if there are no rows."""
    return Measure(
        value, F.sum, lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry)
    )


def row_count() -> Measure:
    """Return a measure that counts rows."""
    return total(F.lit(1))


def min_measure(value: Column) -> Measure:
    """Return a measure for the minimum of ``value``."""
    return Measure(value, F.min, F.least)


def max_measure(value: Column) -> Measure:
    """Return a measure for the maximum of ``value``."""
    return Measure(value, F.max, F.greatest)


def nearest_non_null(value: Column) -> Measure:
    """Return a measure for the nearest non-null ``value`` (``lag`` or ``lead`` on a struct)."""
    return Measure(
        value, lambda c: F.last(c, ignorenulls=True), F.coalesce, depends_on_order=True
    )


def add_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    before: Mapping[str, Measure] | None = None,
    after: Mapping[str, Measure] | None = None,
    sort: bool = False,
) -> DataFrame:
    """Add a column per measure over the same key's rows strictly ``before`` or ``after`` each row.

    ``order_by`` sorts ascending with nulls first and must be unique within a key. With no ``keys``
    the whole table is one group. With ``sort`` the output is in window order, which is reversed if
    there are only ``after`` measures; this requires no additional shuffle.
    """
    slices = plan_slices(df, keys, order_by)
    specs = [
        _MeasureSpec(name, measure, False) for name, measure in (before or {}).items()
    ]
    specs += [
        _MeasureSpec(name, measure, True) for name, measure in (after or {}).items()
    ]

    sliced_df = slices.assign(df)
    if sort:
        sliced_df = sliced_df.repartitionByRange(*_sort_columns([SLICE], not before))
    else:
        # Assign slices round-robin, since hashing so few values would leave partitions unbalanced.
        num_partitions = min(shuffle_partitions(df.sparkSession), len(slices.cuts) + 1)
        sliced_df = sliced_df.repartitionById(num_partitions, F.col(SLICE))

    local_measures = {
        f"_near_{name}": m.fold(m.value).over(
            _preceding_rows_window([SLICE, *keys], order_by, descending)
        )
        for name, m, descending in specs
    }
    join_condition = (F.col(SLICE) == F.col("_heir")) & (
        _sequence(keys) == F.col("_sequence")
    )
    carry_df = F.broadcast(_cross_slice_measures(df, slices, specs))
    sliced_df = sliced_df.withColumns(local_measures).join(
        carry_df, join_condition, "left"
    )
    if sort:
        sliced_df = sliced_df.orderBy(
            *_sort_columns([SLICE, *keys, *order_by], not before)
        )
    merged_measures = [
        measure.merge(F.col(f"_near_{name}"), F.col(f"_far_{name}")).alias(name)
        for name, measure, _ in specs
    ]
    return sliced_df.select(*df.columns, *merged_measures)


def add_surrogate_keys(
    df: DataFrame, id_column: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Add ``id_column`` with consecutive ids from ``start``, ordered by a unique ``order_by``."""
    numbered = add_running_measures(df, [], order_by, before={id_column: row_count()})
    return numbered.select((F.col(id_column) + start).alias(id_column), *df.columns)


def number_stored_rows(df: DataFrame, id_column: str, start: int = 1) -> DataFrame:
    """Add consecutive ids from ``start`` to a plain Parquet scan without shuffling it.

    ``id_column`` is derived from the row's index in its file and the row counts of preceding files.
    The offsets take one row per file, no more than the file listing already held to plan the scan.
    """
    if not count_rows(df):
        return df.select(F.lit(None).cast("long").alias(id_column), "*")
    file, row_in_file = STORAGE_ORDER
    indexed = with_storage_order(df)
    file_counts = (
        indexed.groupBy(file).count().withColumn("_all_files", F.col("count") > 0)
    )
    rows_before = F.zeroifnull(
        F.sum("count").over(_preceding_rows_window(["_all_files"], [file], False))
    )
    offsets = file_counts.select(file, rows_before.alias("_offset"))
    row_id = F.col("_offset") + F.col(row_in_file) + start
    return indexed.join(F.broadcast(offsets), file).select(
        row_id.alias(id_column), *df.columns
    )


def sort_with_row_numbers(
    df: DataFrame, id_column: str, *, descending: bool = False
) -> DataFrame:
    """Sort by a unique id and prepend the 1-based row number as ``list_no``."""
    direction = "after" if descending else "before"
    numbered = add_running_measures(
        df, [], [id_column], sort=True, **{direction: {"list_no": row_count()}}
    )
    return numbered.select((F.col("list_no") + 1).alias("list_no"), *df.columns)


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    *,
    row_order: tuple[str, str],
    history_order: tuple[str, str],
    measures: Mapping[str, Measure],
    forward: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add measures computed over the ``history`` of each row's key, as of the row's timestamp.

    With ``forward`` they cover the history from that timestamp onward. ``inclusive`` controls
    whether exact timestamp matches are included. Each order is a timestamp column and a unique
    tie-breaker id. Null keys and null timestamps never match.

    The two sides are unioned into one timeline and scanned, which avoids joining each row to the
    full history of its key.
    """
    left_sorts_first = forward == inclusive

    def build_timeline_columns(
        order_by: tuple[str, str], is_left: bool
    ) -> dict[str, Column]:
        time_column, tie_breaker = order_by
        return {
            "_is_row": F.lit(is_left),
            "_timed": F.col(time_column).isNotNull(),
            "_time": F.col(time_column),
            "_turn": F.lit(0 if is_left == left_sorts_first else 1),
            "_tie": F.col(tie_breaker),
        }

    values = {f"_value_{name}": measure.value for name, measure in measures.items()}
    history_events = history.dropna(subset=[*keys, history_order[0]]).select(
        *keys,
        *[
            c.alias(name)
            for name, c in (
                build_timeline_columns(history_order, False) | values
            ).items()
        ],
    )
    timeline = df.withColumns(build_timeline_columns(row_order, True)).unionByName(
        history_events, allowMissingColumns=True
    )
    timeline_measures = {
        name: replace(m, value=F.col(f"_value_{name}")) for name, m in measures.items()
    }
    direction = "after" if forward else "before"
    result = add_running_measures(
        timeline,
        [*keys, "_timed"],
        ["_time", "_turn", "_tie"],
        **{direction: timeline_measures},
    )
    return result.filter("_is_row").select(*df.columns, *measures)


class _MeasureSpec(NamedTuple):
    name: str
    measure: Measure
    backwards: bool


def _cross_slice_measures(
    df: DataFrame, slices: Slices, specs: Sequence[_MeasureSpec]
) -> DataFrame:
    """Compute each slice's carry-over from other slices, for keys that cross a slice boundary."""
    sort_key = F.struct(*slices.order)

    def aggregate_slice(measure: Measure, descending: bool) -> Column:
        if not measure.depends_on_order:
            return measure.fold(measure.value)
        agg_func = F.min_by if descending else F.max_by
        return agg_func(measure.value, F.when(measure.value.isNotNull(), sort_key))

    def compute_carry(name: str, measure: Measure, descending: bool) -> Column:
        window = _preceding_rows_window(["_sequence"], ["_heir"], descending)
        return measure.fold(F.col(name)).over(window).alias(f"_far_{name}")

    return (
        slices.assign(df.filter(slices.may_span()))
        .groupBy(_sequence(slices.keys).alias("_sequence"), F.col(SLICE).alias("_heir"))
        .agg(
            *[
                aggregate_slice(measure, descending).alias(name)
                for name, measure, descending in specs
            ]
        )
        .select("_sequence", "_heir", *[compute_carry(*spec) for spec in specs])
    )


def _sequence(keys: Sequence[str]) -> Column:
    """Pack the keys into a struct for null-safe equality. A dummy field allows empty ``keys``."""
    return F.struct(F.col(SLICE) >= 0, *keys)


def _sort_columns(columns: Sequence[str], descending: bool) -> list[Column]:
    return [F.desc(column) if descending else F.asc(column) for column in columns]


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    """Return a window over all rows strictly preceding the current row.

    To cover following rows, the sort order is reversed instead, because Spark recomputes an
    unbounded following frame for every row.
    """
    window = Window.partitionBy(*partition_by).orderBy(
        *_sort_columns(order_by, descending)
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)
