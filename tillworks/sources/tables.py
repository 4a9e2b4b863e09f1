"""Read input tables, stored as ``<data_dir>/<name>.parquet``, with their declared schemas."""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.schemas import LOADED_AT, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table stored as a single Parquet file or a folder of Parquet files."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty and can eliminate from joins and unions."""
    return spark.read.schema(schema).parquet().limit(0)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, limiting each micro-batch to one input split per core."""
    batch_bytes = spark.sparkContext.defaultParallelism * (128 << 20)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, Spark ignores files over a week older than the newest file, even if they have only just arrived.
    reader = reader.option("maxFileAge", "36500d")
    # The file source accepts a single file only when its path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


class RawTables(NamedTuple):
    """The three raw tables that staged orders are built from."""

    orders: DataFrame
    customers: DataFrame
    payments: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls(
            *(read_table(spark, data_dir, f"raw_{name}") for name in cls._fields)
        )

    @classmethod
    def read_without_payments(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read orders and customers with an empty payments table, for reports that do not need payment data."""
        empty_payments = empty_dataframe(spark, TABLE_SCHEMAS["raw_payments"])
        return cls(
            read_table(spark, data_dir, "raw_orders"),
            read_table(spark, data_dir, "raw_customers"),
            empty_payments,
        )

    def by_state(self) -> Self:
        """Null out all customer attributes except state, so that deduplication does not read the unused columns."""
        unused_columns = self.customers.drop(
            "customer_id", "customer_state", LOADED_AT
        ).columns
        return self._replace(
            customers=self.customers.withColumns(
                dict.fromkeys(unused_columns, F.lit(None).cast("string"))
            )
        )

    def where(self, condition: Column) -> Self:
        """Filter each table by ``condition``, typically a predicate on the load timestamp."""
        return type(self)(*(df.where(condition) for df in self))

    def by_table_name(self) -> dict[str, DataFrame]:
        return {f"raw_{name}": df for name, df in self._asdict().items()}
