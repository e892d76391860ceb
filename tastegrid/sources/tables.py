"""Input tables for the built-in jobs, stored as `<name>.parquet` in a single directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastegrid import schemas
from tastegrid.model import Model
from tastegrid.operators.factors import valid_vectors
from tastegrid.operators.ratings import current_ratings
from tastegrid.scaling.limits import is_skew_safe
from tastegrid.scaling.scratch import materialize
from tastegrid.settings import DEFAULT_SETTINGS, Settings

SCHEMAS = {
    "rating_log": schemas.RATING_LOG_SCHEMA,
    "drift_log": schemas.DRIFT_LOG_SCHEMA,
    "rating_lines": schemas.LINES_SCHEMA,
    "eval_ratings": schemas.EVAL_RATINGS_SCHEMA,
    "query_log": schemas.QUERY_LOG_SCHEMA,
    "query_lines": schemas.LINES_SCHEMA,
    "user_factors": schemas.USER_FACTORS_SCHEMA,
    "item_factors": schemas.ITEM_FACTORS_SCHEMA,
    "factor_updates": schemas.FACTOR_UPDATES_SCHEMA,
    "tile_picks": schemas.TILE_SELECTION_SCHEMA,
}


@dataclass(frozen=True)
class TableReader:
    """Reads tables from a directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def observed_ratings(self, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
        """Return the current ratings as of the end of `rating_log`."""
        return current_ratings(self["rating_log"], settings.min_abs_rating)

    def reusable_ratings(self, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
        """Return the current ratings, materialized for reuse unless the data is very small."""
        ratings = self.observed_ratings(settings).selectExpr(
            *schemas.PAIR_KEY, "rating"
        )
        return ratings if is_skew_safe(ratings) else materialize(ratings)

    def unchecked_factors(self) -> DataFrame:
        """Return all saved vectors as `side, id, features`, including invalid ones."""
        return self._side("u", "user").union(self._side("v", "item"))

    def saved_model(self, settings: Settings = DEFAULT_SETTINGS) -> Model:
        """Load the saved model, treating invalid vectors as missing."""
        return Model(valid_vectors(self.unchecked_factors(), settings.rank), settings)

    def saved_users(self, settings: Settings = DEFAULT_SETTINGS) -> Model:
        """Load a model with only the user factors, for jobs that do not need the item table."""
        return Model(valid_vectors(self._side("u", "user"), settings.rank), settings)

    def saved_items(self, settings: Settings = DEFAULT_SETTINGS) -> Model:
        """Load a model with only the item factors, for jobs that do not need the user table."""
        return Model(valid_vectors(self._side("v", "item"), settings.rank), settings)

    def _side(self, side: str, entity: str) -> DataFrame:
        return self[f"{entity}_factors"].selectExpr(
            f"'{side}' side", f"{entity}_id AS id", "features"
        )
