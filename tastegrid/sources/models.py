"""Model persistence in a versioned store."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid import schemas
from tastegrid.functions.vectors import is_valid_vector
from tastegrid.model import Model
from tastegrid.operators import tiles
from tastegrid.operators.biased import BiasedModel, BiasedSettings
from tastegrid.operators.factors import invalid_vectors, valid_vectors
from tastegrid.operators.ratings import invalid_ratings, valid_ratings
from tastegrid.operators.sgd import sgd_epoch
from tastegrid.settings import DEFAULT_SETTINGS, Settings
from tastegrid.sources.store import Draft, Store, Table, Version

FACTORS = Table("factors", schemas.FACTORS_SCHEMA, key=["id", "side"], divide_by="side")
RATINGS = Table(
    "ratings",
    schemas.RATINGS_SCHEMA,
    key=schemas.PAIR_KEY,
    order_by=schemas.ARRIVAL_ORDER,
    stripe=tiles.stratum(DEFAULT_SETTINGS),
)

INVALID_VECTORS = Table("damaged_vectors", schemas.FACTORS_SCHEMA)
SKIPPED_RATINGS = Table("skipped_ratings", f"{schemas.RATINGS_SCHEMA}, reason STRING")


def extend_factors_table(columns_ddl: str) -> Table:
    """Return the factor table definition with extra columns, which other model readers ignore."""
    return replace(FACTORS, schema=f"{schemas.FACTORS_SCHEMA}, {columns_ddl}")


def partition_by_stratum(table: Table, settings: Settings) -> Table:
    """Return a rating table definition partitioned by the strata that `settings` defines."""
    return replace(table, stripe=tiles.stratum(settings))


def read_stratified_ratings(
    version: Version, settings: Settings, table: Table = RATINGS
) -> DataFrame:
    """Read ratings with a `stratum` column, so each sub-epoch scans only its own partitions."""
    return version.read_striped(partition_by_stratum(table, settings), "stratum")


def load_settings(version: Version, default: Settings = DEFAULT_SETTINGS) -> Settings:
    """Load the model settings saved in a version, falling back to `default`."""
    return (
        Settings(**version.info["settings"]) if "settings" in version.info else default
    )


def load_model(
    version: Version,
    default_settings: Settings = DEFAULT_SETTINGS,
    factors: Table = FACTORS,
) -> Model:
    """Load a version's model. The empty version returns an empty model with `default_settings`."""
    ratings = version.read(RATINGS) if RATINGS.name in version.tables else None
    return Model(
        version.read(factors), load_settings(version, default_settings), ratings
    )


def stage_factors(draft: Draft, model: Model, table: Table = FACTORS) -> Model:
    """Write a model's factors and settings to a draft and return the reloaded model."""
    draft.info["settings"] = asdict(model.settings)
    return model.with_factors(draft.replace(table, _validate_factors(model)))


def train_and_stage_factors(
    draft: Draft, model: Model, ratings: DataFrame, epochs: int, table: Table = FACTORS
) -> DataFrame:
    """Run SGD epochs that write directly to a draft and return the reloaded factors."""

    def write_factors(factors: DataFrame) -> DataFrame:
        return stage_factors(draft, model.with_factors(factors), table).factors

    return sgd_epoch(ratings, model, epochs, write_factors)


def stage_changed_factors(draft: Draft, updates: Model, table: Table = FACTORS) -> None:
    """Upsert changed factors into a draft, leaving the others unchanged."""
    draft.info["settings"] = asdict(updates.settings)
    draft.upsert(table, _validate_factors(updates))


def save_model(store: Store, model: Model, table: Table = FACTORS) -> Model:
    """Commit a model as the next version and return the reloaded model.

    If the model has no ratings, the stored ratings are preserved. A non-finite vector fails the
    write, so a diverged model is never committed.
    """
    draft = store.begin()
    if model.ratings is not None:
        draft.meanwhile(
            draft.replace, partition_by_stratum(RATINGS, model.settings), model.ratings
        )
    stage_factors(draft, model, table)
    return load_model(draft.commit(), factors=table)


def import_model(
    store: Store,
    factors: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    log: DataFrame | None = None,
) -> Model:
    """Initialize a store from externally trained factors and an optional rating log.

    Invalid vectors are quarantined. A store that already contains a model is left unchanged. In
    both cases, the current model is returned.
    """
    if not store.count():
        draft = store.begin()
        if log is not None:
            draft.meanwhile(
                draft.upsert,
                partition_by_stratum(RATINGS, settings),
                valid_ratings(log),
            )
        draft.meanwhile(
            draft.append, INVALID_VECTORS, invalid_vectors(factors, settings.rank)
        )
        stage_factors(draft, Model(valid_vectors(factors, settings.rank), settings))
        draft.commit()
    return load_model(store.current())


def merge_ratings(store: Store, log: DataFrame) -> Version:
    """Upsert a log's valid ratings and quarantine the invalid ones in a single commit."""
    draft = store.begin()
    draft.meanwhile(draft.append, SKIPPED_RATINGS, invalid_ratings(log))
    draft.upsert(RATINGS, valid_ratings(log))
    return draft.commit()


def save_biased_model(store: Store, model: BiasedModel) -> None:
    """Commit a model with bias terms as the next version."""
    draft = store.begin()
    draft.info.update(
        global_mean=model.global_mean, biased_settings=asdict(model.settings)
    )
    stage_factors(draft, model.vectors, extend_factors_table("bias DOUBLE"))
    draft.commit()


def load_biased_model(version: Version) -> BiasedModel:
    """Load a model with bias terms from a version."""
    settings = BiasedSettings(**version.info["biased_settings"])
    factors = version.read(extend_factors_table("bias DOUBLE"))
    return BiasedModel(factors, version.info["global_mean"], settings)


def _validate_factors(model: Model) -> DataFrame:
    rank = model.settings.rank
    error_expr = F.expr(
        f"raise_error(concat('vector ', side, ':', id, ' does not hold {rank} finite numbers;"
        " if training diverged, lower the step size'))"
    )
    validated = F.when(is_valid_vector("features", rank), F.col("features")).otherwise(
        error_expr
    )
    return model.factors.withColumn("features", validated)
