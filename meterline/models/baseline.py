"""Constant baseline model against which the other models are evaluated."""

from dataclasses import astuple, dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.execution import create_local_df
from meterline.operators.cleaning import drop_incomplete
from meterline.operators.evaluation import PREDICTION


class Regressor(Protocol):
    """Common interface of fitted regression models, including MLlib's."""

    def transform(self, df: DataFrame, /) -> DataFrame:
        """Add a ``prediction`` column."""

    def save(self, path: str, /) -> None:
        """Write the model to a new directory, from which its class can ``load`` it."""


@dataclass(frozen=True)
class ConstantModel:
    """Predicts the same value for every row."""

    value: float | None
    train_rows: int

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PREDICTION, F.lit(self.value).cast("double"))

    def save(self, path: str) -> None:
        schema = "value double, train_rows bigint"
        create_local_df(SparkSession.active(), [astuple(self)], schema).write.parquet(
            path
        )

    @classmethod
    def load(cls, path: str) -> "ConstantModel":
        return cls(*SparkSession.active().read.parquet(path).first())


# The result of fitting to an empty training set: every prediction is null.
UNTRAINED_MODEL = ConstantModel(None, 0)


def fit_mean(train: DataFrame, label: str) -> ConstantModel:
    """Fit a model that always predicts the mean training label, or null if there is none."""
    return ConstantModel(
        *drop_incomplete(train, [label]).agg(F.avg(label), F.count("*")).first()
    )
