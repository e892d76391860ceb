"""Training hyperparameters."""

from dataclasses import dataclass

MIN_RATING = 1.0
MAX_RATING = 5.0
LIKED_RATING = 4.0


@dataclass(frozen=True)
class Settings:
    """Gradient descent hyperparameters. All affect the result, so they are saved with the model.

    Attributes:
        rank: Number of latent factors per vector.
        step_size: Learning rate for the squared error, whose gradient adds a factor of two.
        reg_user: L2 regularization weight for the user vector in the per-rating loss.
        reg_item: L2 regularization weight for the item vector in the per-rating loss.
        seed: Random seed for vector initialization.
        tile_height: Consecutive user ids per tile of the rating matrix.
        tile_width: Consecutive item ids per tile.
        num_blocks: Number of strata per epoch, and of blocks trained in parallel in each stratum.
        epochs_per_batch: Training epochs to run after each batch of ratings.
        min_abs_rating: Ratings with a smaller absolute value are stored but excluded from
            training, so a rating of 0 acts as a retraction.
        shard_ratings: If set, replaces the fixed update order with model averaging: shards of about
            this many ratings train in parallel and their vectors are averaged.
    """

    rank: int = 100
    step_size: float = 0.01
    reg_user: float = 1e-4
    reg_item: float = 1e-4
    seed: int = 42
    tile_height: int = 10
    tile_width: int = 10
    num_blocks: int = 10
    epochs_per_batch: int = 1
    min_abs_rating: float = 1.0
    shard_ratings: int | None = None

    def __post_init__(self) -> None:
        for name in ("rank", "step_size", "tile_height", "tile_width", "num_blocks"):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive, not {getattr(self, name)}")
        for name in ("reg_user", "reg_item", "epochs_per_batch", "min_abs_rating"):
            if not getattr(self, name) >= 0:
                raise ValueError(
                    f"{name} must not be negative, not {getattr(self, name)}"
                )
        if self.shard_ratings is not None and self.shard_ratings < 1:
            raise ValueError(
                f"shard_ratings must be positive, not {self.shard_ratings}"
            )


DEFAULT_SETTINGS = Settings()
