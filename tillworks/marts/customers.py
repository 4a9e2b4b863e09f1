"""Person-level reports: cohort retention, purchase timelines, revenue concentration and identity resolution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions import money
from tillworks.functions.text import has_text, trim_to_null
from tillworks.functions.times import days_between, month_number
from tillworks.operators.components import connected_components
from tillworks.operators.ordered import (
    next_value,
    row_position,
    previous_value,
    running_total,
    scan_groups,
    scan_large_groups,
)
from tillworks.operators.skew import find_hot_keys, salted_join
from tillworks.schemas import BOUGHT_AT
from tillworks.scratch import checkpointed, written
from tillworks.sources.tables import read_table
from tillworks.staging.facts import order_facts
from tillworks.staging.orders import (
    has_person_id,
    is_valid_purchase,
    read_amounts,
    revenue_cents,
)

PERSON_ID = "customer_unique_id"


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Filter orders to valid purchases that have a person id."""
    return orders.where(is_valid_purchase() & has_person_id())


def retention_by_cohort(staged: DataFrame) -> DataFrame:
    """Compute active customers and revenue by cohort and month offset. Window partitions hold one row per month."""
    monthly_spend = (
        filter_purchases(staged)
        .groupBy(PERSON_ID, "order_month")
        .agg(revenue_cents().alias("cents"))
    )
    cohort_metrics = (
        monthly_spend.withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy(PERSON_ID))
        )
        .groupBy(
            "cohort_month",
            (month_number("order_month") - month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("cents").alias("cents"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics.select(
        *cohort_metrics.drop("cents").columns,
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
        (F.col("cents") / 100).alias("revenue"),
    )


def purchase_timelines(facts: DataFrame) -> DataFrame:
    """Return each person's purchases with a sequence number, days since the previous one and cumulative spend."""
    purchases = written(
        filter_purchases(facts).select("order_id", PERSON_ID, BOUGHT_AT, "order_value")
    )
    scans = {
        "order_no": row_position(),
        "spent": running_total(money.to_cents("order_value")),
        "before": previous_value(BOUGHT_AT),
        "after": next_value(BOUGHT_AT),
    }
    return scan_groups(
        purchases,
        [PERSON_ID],
        [BOUGHT_AT, "order_id"],
        scans,
        find_hot_keys(purchases, PERSON_ID),
    ).select(
        "order_id",
        PERSON_ID,
        BOUGHT_AT,
        "order_no",
        days_between("before", BOUGHT_AT).alias("days_since_previous"),
        (F.col("spent") / 100).alias("spend_to_date"),
        F.col("after").isNull().alias("is_latest"),
    )


def rank_by_spend(staged: DataFrame) -> DataFrame:
    """Rank all persons by revenue, with the cumulative share of total revenue at each rank."""
    person_spend = checkpointed(
        filter_purchases(staged).groupBy(PERSON_ID).agg(revenue_cents().alias("cents"))
    )
    scans = {"spend_rank": row_position(), "reached": running_total(F.col("cents"))}
    return scan_large_groups(
        person_spend, [], [F.desc("cents"), PERSON_ID], scans
    ).select(
        PERSON_ID,
        (F.col("cents") / 100).alias("revenue"),
        "spend_rank",
        (F.col("reached") / person_spend.agg(F.sum("cents")).scalar()).alias(
            "cumulative_share"
        ),
    )


def resolve_identities(raw_customers: DataFrame) -> DataFrame:
    """Group person ids linked transitively by shared customer ids, using the smallest person id as the group id."""
    person_accounts = written(
        raw_customers.where(has_text(PERSON_ID))
        .select(
            F.trim(PERSON_ID).alias(PERSON_ID),
            trim_to_null("customer_id").alias("account"),
        )
        .distinct()
    )
    # An account's owner is its smallest person id. Its other person ids link to the owner rather than to each other.
    holders = person_accounts.where(F.col("account").isNotNull())
    owners = checkpointed(
        holders.groupBy("account").agg(
            F.min(PERSON_ID).alias("owner"), F.count("*").alias("holders")
        )
    )
    shared_accounts = salted_join(
        holders,
        owners.where(F.col("holders") > 1),
        ["account"],
        find_hot_keys(holders, "account"),
        "inner",
    )
    components = connected_components(
        shared_accounts.select(PERSON_ID, "owner")
    ).withColumnRenamed("node", PERSON_ID)

    account_counts = person_accounts.select(
        PERSON_ID, F.lit(0).alias("accounts")
    ).union(owners.select("owner", F.lit(1)))
    persons = (
        account_counts.groupBy(PERSON_ID)
        .agg(F.sum("accounts").alias("accounts"))
        .join(components, PERSON_ID, "left")
    )
    members = written(
        persons.select(
            PERSON_ID, F.coalesce("root", PERSON_ID).alias("group_id"), "accounts"
        )
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("persons"), F.sum("accounts").alias("all_accounts")
    )
    linked_groups = groups.where(F.col("persons") > 1)
    return salted_join(
        members, linked_groups, ["group_id"], find_hot_keys(members, "group_id")
    ).select(
        PERSON_ID,
        "group_id",
        F.coalesce("persons", F.lit(1)).alias("group_persons"),
        F.coalesce("all_accounts", "accounts").alias("group_accounts"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track customer retention and revenue for cohorts defined by month of first purchase.

    Returns one row per cohort and month offset, with the share of the cohort that purchased in that month.
    """
    return retention_by_cohort(read_amounts(spark, data_dir))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each person's purchases, with days since the previous purchase and cumulative spend.

    Returns one row per delivered, paid order that has a person id, numbered chronologically per person.
    """
    return purchase_timelines(order_facts(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all persons by spend to identify those who generate most of the revenue.

    Returns one row per person, with the cumulative share of total revenue up to and including their rank.
    """
    return rank_by_spend(read_amounts(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person ids that belong to the same customer, based on shared customer ids.

    Links are followed transitively. Returns one row per person, with the group id (its smallest person id) and the
    group's person and account counts.
    """
    return resolve_identities(read_table(spark, data_dir, "raw_customers"))
