"""Window functions over groups that are too large for one task.

A Spark window sorts each group in a single task. This module range-partitions a large group into consecutive
slices. The window is evaluated within each slice, and one summary row per slice propagates totals and lag/lead
values across slice boundaries. The results match those of a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillworks.operators.skew import HotKeys, join_on
from tillworks.scratch import checkpointed

SEQ_COLUMN = "_seq"
_SLICE_COLUMN = "_slice"
_GLOBAL_GROUP_COLUMN = "_whole"


def sort_with_sequence(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort ``df`` globally and add ``_seq``, a unique id that increases monotonically in sort order.

    Range partition bounds are sampled, so the result is checkpointed to give all consumers the same ids.
    """
    return checkpointed(
        df.orderBy(*order_by).withColumn(SEQ_COLUMN, F.monotonically_increasing_id())
    )


def slice_id() -> Column:
    """Extract the row's partition id in :func:`sort_with_sequence` from the upper bits of ``_seq``."""
    return F.shiftright(SEQ_COLUMN, 33)


class WindowScan(NamedTuple):
    """A window function decomposed into four parts so it can be evaluated per slice."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Column
    from_other_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_sum(name: str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _lag_non_null(name: str, window: WindowSpec) -> Column:
    return F.expr(f"lag({name}) IGNORE NULLS").over(window)


def _lead_non_null(name: str, window: WindowSpec) -> Column:
    return F.expr(f"lead({name}) IGNORE NULLS").over(window)


def _add(local: Column, carried: Column) -> Column:
    return local + carried


def running_total(value: Column) -> WindowScan:
    """Build a scan for the cumulative sum of ``value``, including the current row. ``value`` must be non-null."""
    return WindowScan(
        lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        F.sum(value),
        _preceding_sum,
        _add,
    )


def row_position() -> WindowScan:
    """Build a scan for the 1-based row number within each group."""
    return running_total(F.lit(1))


def rank() -> WindowScan:
    """Build a scan for the 1-based rank, with gaps after ties. Tied rows are always in the same slice."""
    return WindowScan(
        lambda window: F.rank().over(window).cast("bigint"),
        F.count("*"),
        _preceding_sum,
        _add,
    )


def previous_value(name: str) -> WindowScan:
    """Build a scan for the previous non-null value of a column."""
    last_non_null = F.max_by(name, F.when(F.col(name).isNotNull(), F.col(SEQ_COLUMN)))
    return WindowScan(
        lambda window: _lag_non_null(name, window),
        last_non_null,
        _lag_non_null,
        F.coalesce,
    )


def next_value(name: str) -> WindowScan:
    """Build a scan for the next non-null value of a column."""
    first_non_null = F.min_by(name, F.when(F.col(name).isNotNull(), F.col(SEQ_COLUMN)))
    return WindowScan(
        lambda window: _lead_non_null(name, window),
        first_non_null,
        _lead_non_null,
        F.coalesce,
    )


def scan_slices(
    sorted_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    """Add a column per scan to ``sorted_df``, whose ``_seq`` must increase with ``order_by`` within each group.

    The number of groups must be bounded, because up to one summary row per slice and group is broadcast.
    """
    sliced = sorted_df.withColumn(_SLICE_COLUMN, slice_id())
    slice_key = [*group_cols, _SLICE_COLUMN]
    summaries = sliced.groupBy(*slice_key).agg(
        *(scan.slice_summary.alias(name) for name, scan in scans.items())
    )
    summary_window = Window.partitionBy(*group_cols).orderBy(_SLICE_COLUMN)
    carried = F.struct(
        *(
            scan.from_other_slices(name, summary_window).alias(name)
            for name, scan in scans.items()
        )
    )
    carried_df = F.broadcast(summaries.select(*slice_key, carried.alias("_carried")))
    joined = join_on(
        _scan_with_window(sliced, slice_key, order_by, scans),
        carried_df,
        slice_key,
        null_safe=True,
    )
    results = {
        name: scan.combine(F.col(name), F.col("_carried")[name])
        for name, scan in scans.items()
    }
    return joined.withColumns(results).drop("_carried", _SLICE_COLUMN, SEQ_COLUMN)


def scan_large_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    """Apply ``scans`` to a bounded number of groups of any size, or to the whole table if ``group_cols`` is empty."""
    sorted_df = sort_with_sequence(
        df.withColumn(_GLOBAL_GROUP_COLUMN, F.lit(True)), [*group_cols, *order_by]
    )
    return scan_slices(
        sorted_df, [_GLOBAL_GROUP_COLUMN, *group_cols], order_by, scans
    ).drop(_GLOBAL_GROUP_COLUMN)


def scan_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    scans: Mapping[str, WindowScan],
    hot_keys: HotKeys,
) -> DataFrame:
    """Apply ``scans`` to any number of groups, using slices for ``hot_keys`` and a standard window for the rest."""
    if not hot_keys:
        return _scan_with_window(df, group_cols, order_by, scans)
    is_hot = hot_keys.holds(group_cols)
    non_skewed = _scan_with_window(df.where(~is_hot), group_cols, order_by, scans)
    return non_skewed.unionByName(
        scan_large_groups(df.where(is_hot), group_cols, order_by, scans)
    )


def _scan_with_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumns(
        {name: scan.within_slice(window) for name, scan in scans.items()}
    )
