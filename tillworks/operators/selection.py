"""Exact quantiles and ntile buckets, computed from histograms instead of a full sort.

To find the row at a given rank, rows are counted in coarse, ordered bins. Cumulative counts identify the bin that
contains the rank, and only that bin is searched at a finer granularity. Counts are partially aggregated before
each shuffle, so no task ever receives an entire group, regardless of the number of ties.

In the intermediate DataFrames, ``_rows`` is a row's weight, ``_target`` indexes the requested ranks of a group,
and ``_rank`` is a requested rank, 1-based and relative to the current bin.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.ordered import SEQ_COLUMN, slice_id
from tillworks.operators.skew import join_on
from tillworks.scratch import checkpointed

GROUP_ROWS = "group_rows"

# Order-preserving coarse bins for integers: values up to v fall into sqrt(v) bands, each of which has at
# most 2 * sqrt(v) + 1 distinct values.
_BAND_SQL = "bigint(signum(_value) * sqrt(abs(_value)))"


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Compute exact quantiles of an integer ``value``, returning one row per group with its size in ``group_rows``.

    ``quantiles`` maps output columns to fractions, and ``weight`` names an optional frequency column. Like
    ``percentile``, this ignores nulls and interpolates linearly, but it never collects a group's values in one task.
    """

    def interpolate(index: int, fraction: float) -> Column:
        lower, upper = (
            f"max(if(_target = {2 * index + offset}, _value, NULL))"
            for offset in (0, 1)
        )
        return F.expr(
            f"{lower} + ({upper} - {lower}) * ({_quantile_position_sql(fraction)} % 1)"
        )

    values = df.withColumn("_value", value).where(F.isnotnull("_value"))
    counts = values.groupBy(*group_cols, "_value").agg(
        F.sum(weight or F.lit(1)).alias("_rows")
    )
    counts = checkpointed(counts.withColumn("_band", F.expr(_BAND_SQL)))
    ranks = [
        f"{func}({_quantile_position_sql(fraction)}) + 1"
        for fraction in quantiles.values()
        for func in ("floor", "ceil")
    ]
    band_counts = join_on(
        counts,
        _bands_at_ranks(counts, group_cols, ranks),
        [*group_cols, "_band"],
        "inner",
        null_safe=True,
    )
    return (
        _find_cell_at_rank(band_counts, group_cols, ["_value"])
        .groupBy(*group_cols, GROUP_ROWS)
        .agg(
            *(
                interpolate(index, fraction).alias(name)
                for index, (name, fraction) in enumerate(quantiles.items())
            )
        )
    )


def _quantile_position_sql(fraction: float) -> str:
    """Return SQL for a quantile's 0-based position among the sorted values of its group."""
    return f"({GROUP_ROWS} - 1) * {float(fraction)!r}D"


def with_ntiles(
    sorted_df: DataFrame,
    measures: Mapping[str, str],
    num_buckets: int,
    series: str | None = None,
) -> DataFrame:
    """Add ``ntile(num_buckets)`` for each of several non-null integer columns, breaking ties by ``_seq``.

    ``measures`` maps output columns to the columns to bucket. ``sorted_df`` comes from
    :func:`~tillworks.operators.ordered.sort_with_sequence`, so all measures share one sort by the tie-breaker. Only
    the last row of each bucket is looked up; comparing against these boundaries needs no shuffle. ``series`` names
    a low-cardinality column of 0-based series indexes; each series is bucketed separately.
    """
    if num_buckets < 2:
        raise ValueError(f"at least two buckets are needed, got {num_buckets}")
    series_sql = series or "0"
    boundaries = _find_bucket_boundaries(
        sorted_df, list(measures.values()), num_buckets, F.expr(series_sql)
    )
    series_count = 1 + max((index for index, _, _ in boundaries), default=0)

    def series_lookup_sql(values: Sequence[int]) -> str:
        return f"array({', '.join(f'{value}L' for value in values)})[{series_sql}]"

    def exceeds_boundary_sql(measure: str, measure_index: int, bucket: int) -> str:
        series_boundaries = [
            boundaries.get((index, measure_index, bucket), (0, 0))
            for index in range(series_count)
        ]
        value, seq = map(series_lookup_sql, zip(*series_boundaries))
        return f"int({measure} > {value} OR ({measure} = {value} AND {SEQ_COLUMN} > {seq}))"

    def assign_bucket(measure: str, measure_index: int) -> Column:
        return F.expr(
            " + ".join(
                [
                    "1",
                    *(
                        exceeds_boundary_sql(measure, measure_index, i)
                        for i in range(num_buckets - 1)
                    ),
                ]
            )
        )

    return sorted_df.withColumns(
        {
            name: assign_bucket(measures[name], index)
            for index, name in enumerate(measures)
        }
    )


def _find_bucket_boundaries(
    sorted_df: DataFrame,
    measures: Sequence[str],
    num_buckets: int,
    series_index: Column,
) -> dict[tuple[int, int, int], tuple[int, int]]:
    """Map (series, measure, bucket) to the value and ``_seq`` of the bucket's last row.

    The search narrows from a band to one value within one slice, and then to a single row. All broadcast or
    collected data has one row per series, measure and bucket.
    """
    group_cols = ["_series", "_measure"]
    values = sorted_df.select(
        series_index.alias("_series"),
        SEQ_COLUMN,
        F.posexplode(F.array(*measures)).alias("_measure", "_value"),
    ).withColumns({"_band": F.expr(_BAND_SQL), "_slice": slice_id(), "_rows": F.lit(1)})

    def filter_to_bins(bins: DataFrame, bin_cols: Sequence[str]) -> DataFrame:
        return values.join(
            F.broadcast(bins.select(*group_cols, *bin_cols, "_target", "_rank")),
            [*group_cols, *bin_cols],
        )

    ranks = [
        f"{GROUP_ROWS} div {num_buckets} * {n} + least({GROUP_ROWS} % {num_buckets}, {n})"
        for n in range(1, num_buckets)
    ]
    band_rows = filter_to_bins(_bands_at_ranks(values, group_cols, ranks), ["_band"])
    tie_cols = ["_value", "_slice"]
    ties = band_rows.groupBy(*group_cols, "_target", "_rank", *tie_cols).agg(
        F.count("*").alias("_rows")
    )
    last_rows = _find_cell_at_rank(
        filter_to_bins(_find_cell_at_rank(ties, group_cols, tie_cols), tie_cols),
        group_cols,
        [SEQ_COLUMN],
    )
    return {
        tuple(row[:3]): tuple(row[3:])
        for row in last_rows.select(
            *group_cols, "_target", "_value", SEQ_COLUMN
        ).collect()
    }


def _bands_at_ranks(
    df: DataFrame, group_cols: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    """Find the band containing each of ``ranks``, given as SQL expressions over the group size."""
    bands = df.groupBy(*group_cols, "_band").agg(F.sum("_rows").alias("_rows"))
    bands = bands.withColumn(
        GROUP_ROWS, F.sum("_rows").over(Window.partitionBy(*group_cols))
    )
    targets = bands.selectExpr(
        "*", f"posexplode(array({', '.join(ranks)})) AS (_target, _rank)"
    )
    return _find_cell_at_rank(targets, group_cols, ["_band"])


def _find_cell_at_rank(
    bins: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the bin containing each target rank, and make the rank relative to that bin."""
    offset = F.sum("_rows").over(
        Window.partitionBy(*group_cols, "_target").orderBy(*order_cols)
    ) - F.col("_rows")
    return (
        bins.withColumn("_rank", F.col("_rank") - offset)
        .where("_rank BETWEEN 1 AND _rows")
        .drop("_rows")
    )
