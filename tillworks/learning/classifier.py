"""Train, persist and apply logistic regression models for binary classification."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.sources.warehouse import Warehouse


def feature_columns(df: DataFrame) -> list[str]:
    """Return the feature column names, identified by the ``x_`` prefix."""
    return [name for name in df.columns if name.startswith("x_")]


def train_classifier(
    examples: DataFrame, label_col: str, encoder: Transformer, penalty: float
) -> PipelineModel:
    """Fit a logistic regression for the boolean ``label_col`` on the ``features`` produced by ``encoder``.

    ``penalty`` is divided by the number of examples to get the L2 weight, so regularisation weakens as the data
    grows. With no examples, the model predicts a probability of 0.5.
    """
    example_count = examples.count()
    training_data = encoder.transform(examples).select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    if example_count == 0:
        training_data = _make_prior_examples(training_data)
    regression = LogisticRegression(
        family="binomial",
        regParam=penalty / max(example_count, 1),
        standardization=False,
        tol=1e-4,
        probabilityCol="chances",
    )
    return PipelineModel([encoder, regression.fit(training_data)])


def _make_prior_examples(training_data: DataFrame) -> DataFrame:
    """Create one example per class with an all-zero feature vector."""
    zero_vector = Vectors.sparse(
        training_data.schema["features"].metadata["ml_attr"]["num_attrs"], {}
    )
    return training_data.sparkSession.createDataFrame(
        [(zero_vector, 0.0), (zero_vector, 1.0)], training_data.schema
    )


def with_probability(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Score each row with ``model`` and add the positive-class ``probability``."""
    return model.transform(df).select(
        *df.columns, vector_to_array(F.col("chances"))[1].alias("probability")
    )


def save_model(model: PipelineModel, warehouse: Warehouse, name: str) -> None:
    """Save a model, overwriting any existing model with the same name."""
    model.write().overwrite().save(f"{warehouse.root}/models/{name}")


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load a saved model for scoring new rows with :func:`with_probability`."""
    return PipelineModel.load(f"{warehouse.root}/models/{name}")
