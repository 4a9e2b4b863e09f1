"""Check that each distributed operator exactly matches its single-task reference implementation."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillworks.operators import ordered, weighted
from tillworks.operators.compare import compare_versions
from tillworks.operators.components import connected_components
from tillworks.operators.selection import exact_quantiles, with_ntiles
from tillworks.operators.skew import (
    find_hot_keys,
    join_on,
    lookup_join,
    salted_join,
    split_by_key_bitmap,
    two_sided_salted_join,
)
from tillworks.scratch import checkpointed
from tillworks.session import BROADCAST_ROWS

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def sales(spark):
    """Return 400 skewed rows, about half of them for one shop, with many ties and nulls."""
    choice = random.Random(2).choice
    shops = [*["hot"] * 40, *[None] * 5, *(f"s{i}" for i in range(40))]
    amounts = [*[1] * 30, 0, -7, -(10**12), 10**15, *range(100, 130)]
    rows = [
        (choice(shops), i, choice(amounts), choice([None, None, i])) for i in range(400)
    ]
    return checkpointed(
        spark.createDataFrame(
            rows, "shop string, id bigint, amount bigint, note bigint"
        )
    )


@pytest.fixture(scope="module")
def owners(spark):
    rows = [
        *(("hot", f"h{i}") for i in range(9)),
        (None, "nobody"),
        ("s1", "a"),
        ("s1", "a"),
        ("zz", "b"),
    ]
    return checkpointed(spark.createDataFrame(rows, "shop string, owner string"))


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("size", [0, 1, 4, 7, 398])
def test_ntiles_match_window_ntile(sales, size):
    df = sales.where(F.col("id") < size)
    tiebreakers = [F.asc_nulls_last("shop"), "id"]
    actual = with_ntiles(
        ordered.sort_with_sequence(df, tiebreakers),
        {"by_amount": "amount", "by_id": "id"},
        5,
    )
    expected = df.select(
        "id",
        *(
            F.ntile(5).over(Window.orderBy(column, *tiebreakers))
            for column in ("amount", "id")
        ),
    )
    assert collect_sorted_rows(
        actual, "id", "by_amount", "by_id"
    ) == collect_sorted_rows(expected)


def test_ntiles_are_computed_per_group(sales):
    df = sales.withColumn(
        "series", F.expr("int(CASE WHEN id < 2 THEN 0 ELSE 2 + id % 2 END)")
    )
    actual = with_ntiles(
        ordered.sort_with_sequence(df, ["id"]), {"bucket": "amount"}, 3, "series"
    )
    expected = df.select(
        "id", F.ntile(3).over(Window.partitionBy("series").orderBy("amount", "id"))
    )
    assert collect_sorted_rows(actual, "id", "bucket") == collect_sorted_rows(expected)


def test_exact_quantiles_match_percentile(sales):
    quantiles = {"least": 0.0, "quarter": 0.25, "median": 0.5, "greatest": 1.0}
    df = sales.select(
        "shop",
        F.nullif("amount", F.lit(0)).alias("amount"),
        (F.col("id") % 3 + 1).alias("weight"),
    )
    expected = df.groupBy("shop").agg(
        *(F.percentile("amount", q, F.col("weight")) for q in quantiles.values())
    )
    actual = exact_quantiles(df, ["shop"], F.col("amount"), quantiles, "weight")
    assert collect_sorted_rows(actual, "shop", *quantiles) == [
        row for row in collect_sorted_rows(expected) if row[1] is not None
    ]


def test_scans_match_window_functions(sales):
    scans = {
        "position": ordered.row_position(),
        "total": ordered.running_total(F.col("amount")),
        "before": ordered.previous_value("note"),
        "after": ordered.next_value("note"),
    }
    hot_keys = find_hot_keys(sales, "shop")
    window = Window.partitionBy("shop").orderBy("id")
    window_exprs = [
        "row_number()",
        "sum(amount)",
        "lag(note) IGNORE NULLS",
        "lead(note) IGNORE NULLS",
    ]
    expected = sales.select("*", *(F.expr(expr).over(window) for expr in window_exprs))
    assert hot_keys
    assert collect_sorted_rows(
        ordered.scan_groups(sales, ["shop"], ["id"], scans, hot_keys)
    ) == collect_sorted_rows(expected)


def test_global_rank_gives_ties_equal_rank(sales):
    actual = ordered.scan_large_groups(
        sales, [], [F.desc("amount")], {"rank": ordered.rank()}
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        sales.select("*", F.rank().over(Window.orderBy(F.desc("amount"))))
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_regular_join(sales, owners, how, null_safe):
    join_condition = (
        sales.shop.eqNullSafe(owners.shop) if null_safe else sales.shop == owners.shop
    )
    expected = sales.join(owners, join_condition, how).drop(owners.shop)
    actual = salted_join(
        sales, owners, ["shop"], find_hot_keys(sales, "shop"), how, null_safe
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_two_sided_salted_join_handles_skew_on_both_sides(sales, owners):
    actual = two_sided_salted_join(
        sales,
        owners,
        ["shop"],
        find_hot_keys(sales, "shop"),
        find_hot_keys(owners, "shop"),
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        join_on(sales, owners, ["shop"])
    )


@pytest.mark.parametrize(
    ("splits", "other"), [(1, "id"), (40, "0")], ids=["in one split", "as exact copies"]
)
def test_salted_join_distributes_hot_key_across_partitions(
    spark, owners, splits, other
):
    df = spark.range(0, 4000, numPartitions=splits).selectExpr(
        "if(id > 0, 'hot', 's1') AS shop", f"{other} AS other"
    )
    assert (
        largest_partition_fraction(
            salted_join(df, owners, ["shop"], find_hot_keys(df, "shop"))
        )
        < 0.4
    )


def test_lookup_join_broadcasts_only_within_row_limit(spark, sales, owners, capsys):
    for limit, is_broadcast in ((owners.count(), True), (owners.count() - 1, False)):
        spark.conf.set(BROADCAST_ROWS.key, limit)
        lookup_join(sales, owners, ["shop"]).explain()
        assert ("Broadcast" in capsys.readouterr().out) is is_broadcast


def test_collapse_and_expand_duplicates_round_trip(spark):
    df = spark.range(10_000).selectExpr(
        "if(id < 9000, 'hot', string(id % 500)) AS shop", "id > 8900 AS late"
    )
    collapsed_df = weighted.collapse_duplicates(df)
    assert collapsed_df.count() == 502
    assert collect_sorted_rows(
        weighted.expand_duplicates(collapsed_df, spread=True)
    ) == collect_sorted_rows(df)
    assert collect_sorted_rows(
        weighted.expand_duplicates(collapsed_df.where("NOT late"), number="n"), "n"
    ) == [(n,) for n in range(8901)]


@pytest.mark.parametrize(
    ("rows", "copies"), [(1, 400_000), (4000, 1)], ids=["one heavy row", "many alike"]
)
def test_expanded_duplicates_are_distributed_across_partitions(spark, rows, copies):
    collapsed_df = spark.range(0, rows, numPartitions=40).selectExpr(
        "id >= 0 AS alike", f"{copies}L AS copies"
    )
    assert (
        largest_partition_fraction(
            weighted.expand_duplicates(collapsed_df, spread=True)
        )
        < 0.4
    )


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 130)),
        (200, 200),
        (201, 202),
        (202, 201),
    ]
    edges += [(rng.randrange(300, 380), rng.randrange(300, 380)) for _ in range(50)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_sorted_rows(connected_components(spark.createDataFrame(edges)))
        == expected
    )


def test_compare_versions_is_null_safe(spark):
    old_df = spark.createDataFrame(
        [(None, 1), ("gone", 2), ("same", None), ("emptied", 3)],
        "name string, value int",
    )
    new_df = spark.createDataFrame(
        [(None, 5), ("fresh", None), ("same", None), ("emptied", None)], old_df.schema
    )
    assert collect_sorted_rows(
        compare_versions(old_df, new_df, ["name"], {"figure": "value"})
    ) == [
        ("emptied", 3, None, "updated"),
        ("fresh", None, None, "inserted"),
        ("gone", 2, None, "deleted"),
        ("same", None, None, "unchanged"),
        (None, 1, 5, "updated"),
    ]


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["semi", "anti"])
def test_bitmap_filtered_join_matches_regular_join(sales, owners, how, null_safe):
    expected = join_on(sales, owners, ["shop"], how, null_safe)
    assert collect_sorted_rows(
        lookup_join(sales, owners, ["shop"], how, null_safe)
    ) == collect_sorted_rows(expected)


def test_key_bitmap_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_key_bitmap(
        spark.range(1_000_000), spark.range(0, 1_000_000, 5), ["id"]
    )
    assert unmatched_df.where("id % 5 = 0").isEmpty()
    assert (
        200_000 <= candidates_df.count() == 1_000_000 - unmatched_df.count() < 205_000
    )
