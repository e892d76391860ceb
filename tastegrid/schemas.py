"""Schemas for input data and model state. Ids in typed columns are zero-based."""

PAIR_KEY = ["user_id", "item_id"]

# Deduplication order: the row that sorts last by these columns is a pair's current rating.
ARRIVAL_ORDER = ["batch_no", "seq", "rating"]

RATING_LOG_SCHEMA = (
    "seq BIGINT, batch_no INT, user_id BIGINT, item_id BIGINT, rating DOUBLE, "
    "rated_at TIMESTAMP_NTZ"
)
DRIFT_LOG_SCHEMA = (
    "seq BIGINT, batch_no INT, user_id BIGINT, item_id BIGINT, rating DOUBLE"
)
EVAL_RATINGS_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE"
QUERY_LOG_SCHEMA = (
    "query_id BIGINT, batch_no INT, user_id BIGINT, item_id BIGINT, caller_note STRING"
)
LINES_SCHEMA = "file_name STRING, line_no BIGINT, line_text STRING"
USER_FACTORS_SCHEMA = "user_id BIGINT, features ARRAY<DOUBLE>"
ITEM_FACTORS_SCHEMA = "item_id BIGINT, features ARRAY<DOUBLE>"
FACTOR_UPDATES_SCHEMA = (
    "user_id BIGINT, item_id BIGINT, batch_no INT, "
    "user_features ARRAY<DOUBLE>, item_features ARRAY<DOUBLE>"
)
TILE_SELECTION_SCHEMA = "tile_row BIGINT, tile_col BIGINT"

RATINGS_SCHEMA = (
    "user_id BIGINT, item_id BIGINT, batch_no INT, seq BIGINT, rating DOUBLE"
)

# side is 'u' for a user and 'v' for an item.
FACTORS_SCHEMA = "side STRING, id BIGINT, features ARRAY<DOUBLE>"
