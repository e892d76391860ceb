"""A matrix factorization model backed by DataFrames."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tastegrid import schemas
from tastegrid.scaling.scratch import create_small_dataframe
from tastegrid.settings import DEFAULT_SETTINGS, Settings


@dataclass(frozen=True)
class Model:
    """User and item factor vectors whose dot product predicts a rating.

    Attributes:
        factors: `side, id, features` with one valid vector per id, plus any extra columns.
        settings: Initialization and training settings.
        ratings: The latest rating for each user-item pair, if retained for training.
    """

    factors: DataFrame
    settings: Settings = DEFAULT_SETTINGS
    ratings: DataFrame | None = None

    @classmethod
    def empty(
        cls, spark: SparkSession, settings: Settings = DEFAULT_SETTINGS
    ) -> "Model":
        """Create an untrained model with no factors."""
        return cls(create_small_dataframe(spark, [], schemas.FACTORS_SCHEMA), settings)

    @property
    def users(self) -> DataFrame:
        """The user vectors as `id, features`."""
        return self.factors.filter("side = 'u'").drop("side")

    @property
    def items(self) -> DataFrame:
        """The item vectors as `id, features`."""
        return self.factors.filter("side = 'v'").drop("side")

    def with_factors(self, factors: DataFrame) -> "Model":
        """Return a copy of the model with the given factors."""
        return replace(self, factors=factors)

    def with_ratings(self, ratings: DataFrame) -> "Model":
        """The same settings and vectors with other ratings."""
        return replace(self, ratings=ratings)


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union user and item DataFrames with the same schema, labeling each row with its `side`."""
    return users.selectExpr("'u' AS side", "*").unionByName(
        items.selectExpr("'v' AS side", "*")
    )
