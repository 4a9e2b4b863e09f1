"""Model tests: holdout evaluation, no data leakage, and handling of dirty and empty tables."""

from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    FIRST_LOADED_AT,
    add_rows,
    make_customer,
    order,
    query_duckdb,
    collect_sorted_rows,
    run_cases_concurrently,
)
from tillworks.defaults import FORECAST_START, TRAINING_CUTOFF
from tillworks.functions.times import instant
from tillworks.jobs import JOBS
from tillworks.learning.classifier import feature_columns, load_model, with_probability
from tillworks.learning.clusters import ClusterModel
from tillworks.learning.forecast import forecast_revenue
from tillworks.learning.late_delivery import late_delivery_model
from tillworks.learning.lifetime_value import estimate_lifetime_value
from tillworks.learning.repeat_purchase import (
    QUARTER,
    build_purchase_features,
    read_purchases,
)
from tillworks.learning.review_text import review_text_model, build_review_examples
from tillworks.plain_sql import plain_sql
from tillworks.schemas import BOUGHT_AT, DELIVERED_AT, DUE_AT
from tillworks.sources.tables import read_table

# Job name -> (prediction column, maximum allowed value).
MODEL_OUTPUTS = {
    "rfm_clusters": ("cluster_id", 4),
    "repeat_purchase_model": ("probability", 1),
    "late_delivery_model": ("probability", 1),
    "review_text_model": ("probability", 1),
    "state_revenue_forecast": ("forecast_revenue", 1e300),
    "customer_lifetime_value": ("lifetime_value", 1e300),
}
TABLES = ["large_sample", "dirty", "empty"]
FACTS_SCHEMA = "order_status string, customer_state string, order_date timestamp_ntz, order_value double"


@pytest.fixture(scope="module")
def results(request, spark):
    """Run every model job on every input dataset and collect each output as a pandas DataFrame."""
    data_dirs = {tables: request.getfixturevalue(f"{tables}_dir") for tables in TABLES}

    def run_job(case):
        tables, name = case
        return JOBS[name](spark, data_dirs[tables]).toPandas()

    return run_cases_concurrently(run_job, product(TABLES, MODEL_OUTPUTS))


def roc_auc(y_true, y_score):
    n_pos, n_neg = y_true.sum(), (~y_true).sum()
    return (y_score.rank()[y_true].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("name", MODEL_OUTPUTS)
@pytest.mark.parametrize("tables", TABLES)
def test_predictions_are_in_range(results, tables, name):
    column, max_value = MODEL_OUTPUTS[name]
    predictions = results[tables, name].result()[column]
    assert predictions.empty == (tables == "empty")
    assert predictions.between(0, max_value).all()


@pytest.mark.parametrize(
    ("name", "outcome", "least_area", "bias"),
    [
        ("repeat_purchase_model", "bought_again", 0.78, 0.05),
        ("late_delivery_model", "late", 0.72, 0.1),
        ("review_text_model", "unhappy", 0.85, 0.1),
    ],
)
def test_classifiers_meet_auc_and_bias_thresholds_on_holdout(
    results, name, outcome, least_area, bias
):
    predictions = results["large_sample", name].result()
    assert predictions.iloc[:, 0].is_unique
    assert roc_auc(predictions[outcome], predictions.probability) >= least_area
    assert predictions.probability.mean() == pytest.approx(
        predictions[outcome].mean(), abs=bias
    )


def test_clusters_are_compact_and_converged(results):
    customers = results["large_sample", "rfm_clusters"].result()
    points = np.column_stack(
        [
            customers.recency_days,
            np.log(customers[["frequency_orders", "monetary_total"]]),
        ]
    )
    points, labels = (points - points.mean(axis=0)) / points.std(
        axis=0
    ), customers.cluster_id.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.38 * (points**2).sum()


def test_saved_cluster_model_assigns_new_customers(spark, warehouse):
    schema = "recency_days bigint, frequency_orders bigint, monetary_total double"
    train_df = spark.createDataFrame(
        [(days, 1, 50.0) for days in (1, 2, 3, 300, 310)], schema
    )
    ClusterModel.fit(train_df, clusters=2).store(warehouse)
    new_df = spark.createDataFrame([(20, 4, 9.0), (900, 1, 50.0)], schema)
    assert collect_sorted_rows(
        ClusterModel.load(warehouse).assign(new_df), "recency_days", "cluster_id"
    ) == [(20, 0), (900, 1)]


def test_forecast_error_is_comparable_to_trailing_mean_baseline(
    results, large_sample_dir
):
    baseline_sql = f"""
        SELECT ifnull(customer_state, 'none'), sum(order_value) / 8 FROM ({plain_sql("order_facts")})
        WHERE order_status = 'DELIVERED' AND DATE '{FORECAST_START}' - order_date::DATE BETWEEN 1 AND 56 GROUP BY 1
    """
    forecast = results["large_sample", "state_revenue_forecast"].result()
    baseline = (
        forecast.customer_state.fillna("none")
        .map(dict(query_duckdb(large_sample_dir, baseline_sql)[1]))
        .fillna(0)
    )
    error, baseline_error = (
        (y_pred - forecast.actual_revenue).abs().sum()
        for y_pred in (forecast.forecast_revenue, baseline)
    )
    assert error <= 1.5 * baseline_error


def test_forecast_extrapolates_trend_and_ignores_future_data(spark):
    start = datetime(2024, 3, 4)
    history = [
        (start + timedelta(weeks=week), 200.0 + 10 * week) for week in range(-10, 0)
    ]
    orders = [("DELIVERED", state, *sale) for state in ("AA", None) for sale in history]
    orders += [("DELIVERED", state, start, 9999.0) for state in ("AA", "newcomer")]
    assert collect_sorted_rows(
        forecast_revenue(
            spark.createDataFrame(orders, FACTS_SCHEMA), start.date(), weeks=2
        )
    ) == [
        ("AA", date(2024, 3, 4), 9999, pytest.approx(200)),
        ("AA", date(2024, 3, 11), 0, pytest.approx(210)),
        (None, date(2024, 3, 4), 0, pytest.approx(200)),
        (None, date(2024, 3, 11), 0, pytest.approx(210)),
    ]


def test_oldest_week_affects_forecast(spark):
    def run_forecast(oldest_revenue):
        sales = [(-80, oldest_revenue), *((week, 100.0) for week in range(-79, 0))]
        orders = [
            ("DELIVERED", "AA", datetime(2024, 3, 4) + timedelta(weeks=week), value)
            for week, value in sales
        ]
        facts_df = spark.createDataFrame(orders, FACTS_SCHEMA)
        return (
            forecast_revenue(facts_df, FORECAST_START, weeks=1, outsize_deviations=99)
            .first()
            .forecast_revenue
        )

    assert run_forecast(100.0) == pytest.approx(100)
    assert run_forecast(1.0) > 100.1


def test_expected_spend_predicts_next_quarter_spend(spark, large_sample_dir):
    purchases_df = read_purchases(spark, large_sample_dir)
    holdout_df = purchases_df.where(
        F.col(BOUGHT_AT).between(
            instant(TRAINING_CUTOFF), instant(TRAINING_CUTOFF + QUARTER)
        )
    )
    actual_spend_df = holdout_df.groupBy("customer_unique_id").agg(
        F.sum("order_value").alias("spent")
    )
    estimates_df = estimate_lifetime_value(
        purchases_df, TRAINING_CUTOFF, yearly_discount=0.1
    )
    customers = (
        estimates_df.join(actual_spend_df, "customer_unique_id", "left")
        .fillna(0)
        .toPandas()
    )
    # Exclude the guest checkout ID: it is not a real customer and would dominate the totals.
    customers = customers.drop(customers.frequency_orders.idxmax())
    assert roc_auc(customers.spent > 0, customers.expected_spend_90d) >= 0.75
    assert customers.expected_spend_90d.sum() == pytest.approx(
        customers.spent.sum(), rel=0.3
    )
    assert (customers.lifetime_value >= customers.expected_spend_90d).all()


def test_purchase_features_do_not_leak_future_data(spark, dirty_dir):
    purchases_df = read_purchases(spark, dirty_dir)
    features_df = build_purchase_features(purchases_df, TRAINING_CUTOFF)
    pre_cutoff_df = build_purchase_features(
        purchases_df.where(F.col(BOUGHT_AT) < instant(TRAINING_CUTOFF)), TRAINING_CUTOFF
    )
    columns = ["customer_unique_id", *feature_columns(features_df)]
    assert not features_df.where("bought_again").isEmpty()
    assert collect_sorted_rows(features_df, *columns) == collect_sorted_rows(
        pre_cutoff_df, *columns
    )


def test_late_delivery_model_trains_only_on_orders_delivered_before_cutoff(
    spark, tmp_path
):
    def make_orders(id_prefix, state, purchased, due, delivered, count=40):
        days = {BOUGHT_AT: purchased, DUE_AT: due, DELIVERED_AT: delivered}
        timestamps = {column: f"2024-{day} 00:00:00" for column, day in days.items()}
        return [order(f"{id_prefix}{i}", state, **timestamps) for i in range(count)]

    data_dir = add_rows(
        tmp_path,
        raw_customers=[
            make_customer(state, customer_state=state) for state in ("FAR", "NEAR")
        ],
        raw_orders=[
            *make_orders("slow", "FAR", "01-01", "01-21", "01-30"),
            *make_orders("quick", "NEAR", "01-01", "01-21", "01-05"),
            *make_orders(
                "not yet known", "NEAR", "01-01", "01-21", "03-02", count=4000
            ),
            *make_orders("far", "FAR", "04-01", "04-21", "04-05", count=1),
            *make_orders("near", "NEAR", "04-01", "04-21", "04-05", count=1),
            *make_orders("near but late", "NEAR", "04-01", "04-21", "04-30", count=1),
        ],
    )
    probabilities = dict(
        collect_sorted_rows(
            late_delivery_model(spark, data_dir), "order_id", "probability"
        )
    )
    assert (
        probabilities["near0"]
        == probabilities["near but late0"]
        < 0.5
        < probabilities["far0"]
    )


def test_review_text_model_trains_only_on_reviews_before_cutoff(
    spark, tmp_path, warehouse
):
    # Synthetic reviews. Holdout scores contradict their text and must not leak into training.
    train_rows = [
        (f"old{i}", *review)
        for i, review in enumerate([(1, "awful"), (5, "lovely")] * 30)
    ]
    holdout_rows = [
        ("a", 5, "awful"),
        ("b", 5, "AWFUL"),
        ("c", 5, "so " * 1500 + "awful"),
        ("d", 1, "lovely"),
    ]
    reviews = [
        {
            "review_id": review_id,
            "review_score": score,
            "review_comment_message": message,
            "_loaded_at": loaded_at,
        }
        for rows, loaded_at in (
            (train_rows, datetime(2024, 1, 1)),
            (holdout_rows, FIRST_LOADED_AT),
        )
        for review_id, score, message in rows
    ]
    data_dir = add_rows(tmp_path, raw_reviews=reviews)
    probabilities = dict(
        collect_sorted_rows(
            review_text_model(spark, data_dir, warehouse), "review_id", "probability"
        )
    )
    assert (
        probabilities["a"]
        == probabilities["b"]
        == probabilities["c"]
        > 0.5
        > probabilities["d"]
    )
    saved_model = load_model(warehouse, "review_text")
    rescored_df = with_probability(
        build_review_examples(read_table(spark, data_dir, "raw_reviews")), saved_model
    )
    assert probabilities.items() <= set(
        collect_sorted_rows(rescored_df, "review_id", "probability")
    )
