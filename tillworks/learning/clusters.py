"""K-means clustering of customers by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Self

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF
from tillworks.marts.rfm import basic_values
from tillworks.scratch import checkpointed
from tillworks.session import concurrently
from tillworks.sources.warehouse import Warehouse
from tillworks.staging.orders import read_amounts

MODEL_TABLE = "marts.rfm_cluster_model"

_CELLS_PER_STDDEV = 20
_SEEDS = range(4)


def _rfm_features() -> list[Column]:
    return [
        F.col("recency_days").cast("double"),
        F.log("frequency_orders"),
        F.log("monetary_total"),
    ]


def _standardize_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for feature, mean, stddev in zip(_rfm_features(), means, stddevs)
    ]


@dataclass(frozen=True)
class ClusterModel:
    """Scaling parameters for recency, log frequency and log spend, and the cluster centres in standardised units."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, rfm_values: DataFrame, clusters: int) -> Self:
        """Fit k-means with several seeds and keep the model with the lowest training cost.

        Customers are binned into a fine grid in one pass, and k-means runs on the cells, weighted by customer count.
        Every customer contributes to the fit, but the cost per iteration depends only on the number of cells.
        """
        stats = rfm_values.agg(
            *(
                F.array(*map(agg_func, _rfm_features()))
                for agg_func in (F.avg, F.stddev_pop)
            )
        )
        means, stddevs = stats.first()
        if None in means:
            return cls([0.0] * 3, [0.0] * 3, [[0.0] * 3])
        features = _standardize_features(means, stddevs)
        cell_key = [
            F.floor(feature * _CELLS_PER_STDDEV).alias(f"cell_{index}")
            for index, feature in enumerate(features)
        ]
        centroid = array_to_vector(F.array(*map(F.avg, features)))
        cells = checkpointed(
            rfm_values.groupBy(*cell_key).agg(
                centroid.alias("features"), F.count("*").alias("customers")
            )
        )

        def fit_kmeans(seed: int) -> KMeansModel:
            return KMeans(
                k=clusters, seed=seed, weightCol="customers", maxIter=60, tol=0.005
            ).fit(cells)

        best_model = min(
            concurrently(rfm_values.sparkSession, fit_kmeans, _SEEDS),
            key=lambda model: model.summary.trainingCost,
        )
        return cls(
            means,
            stddevs,
            sorted(centre.tolist() for centre in best_model.clusterCenters()),
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> Self:
        return cls(**warehouse.read(MODEL_TABLE).first().asDict())

    def store(self, warehouse: Warehouse) -> None:
        param_cols = [
            F.lit(values).alias(name) for name, values in asdict(self).items()
        ]
        warehouse.replace(
            MODEL_TABLE,
            warehouse.spark.range(0, 1, numPartitions=1).select(*param_cols),
        )

    def assign(self, rfm_values: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest centre to each customer in ``rfm_values``."""
        features = _standardize_features(self.means, self.deviations)
        distances = F.array(
            *(
                sum((feature - coord) ** 2 for feature, coord in zip(features, centre))
                for centre in self.centres
            )
        )
        return rfm_values.withColumn(
            "cluster_id",
            (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
        )


def rfm_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    as_of: datetime = AS_OF,
    clusters: int = 5,
) -> DataFrame:
    """Cluster customers to complement the rule-based segments, and save the model for scoring new customers.

    Runs k-means on standardised recency, log frequency and log spend. Returns each customer with their ``cluster_id``.
    """
    rfm_values = checkpointed(basic_values(read_amounts(spark, data_dir), as_of))
    model = ClusterModel.fit(rfm_values, clusters)
    model.store(warehouse or Warehouse.scratch(spark))
    return model.assign(rfm_values)
