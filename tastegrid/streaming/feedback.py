"""Join served predictions with subsequent ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastegrid import schemas
from tastegrid.model import Model
from tastegrid.operators.ratings import usable_ratings
from tastegrid.operators.scoring import predict
from tastegrid.scaling.aggregates import union_by_name
from tastegrid.scaling.joins import lookup_join
from tastegrid.scaling.scratch import materialize
from tastegrid.sources.store import Draft, Store, Table
from tastegrid.streaming.job import StreamJob

FEEDBACK = Table(
    "feedback",
    "query_id BIGINT, prediction DOUBLE, feedback_batch INT, rating DOUBLE, err DOUBLE",
)

# `offer` is the earliest matching rating seen so far for the request's user-item pair.
PENDING_REQUESTS = Table(
    "waiting_requests",
    "query_id BIGINT, batch_no INT, user_id BIGINT, item_id BIGINT, prediction DOUBLE, "
    "offer STRUCT<batch_no: INT, seq: BIGINT, rating: DOUBLE>",
)
RECENT_RATINGS = Table("recent_ratings", schemas.RATINGS_SCHEMA)
LATE_ARRIVALS = Table(
    "late_arrivals", f"query_id BIGINT, {schemas.RATINGS_SCHEMA}, reason STRING"
)


class FeedbackJoin(StreamJob):
    """Write each request to `FEEDBACK` once, with the earliest rating in its join window.

    The join key is the user-item pair, and the window covers the request's batch plus the next
    `max_delay_batches`. Either stream may run ahead: a request stays pending until no earlier
    rating can arrive, and a rating is retained until no matching request can arrive. A batch closes
    only when its stream starts a later one, so it may span any number of triggers. Late rows are
    joined against the remaining state and also logged in `LATE_ARRIVALS`, since their matches may
    have been evicted.

    Spark's built-in stream-stream join would produce every request-rating combination for a hot
    key before the earliest rating could be selected.
    """

    def __init__(self, store: Store, model: Model, max_delay_batches: int = 2) -> None:
        super().__init__(store)
        self.model = model
        self.patience = max_delay_batches

    def start_on(
        self, requests: DataFrame, ratings: DataFrame, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the job on the request and rating streams, each ordered by batch."""
        requests = requests.selectExpr(
            "true AS is_request", "query_id", "batch_no", *schemas.PAIR_KEY
        )
        ratings = ratings.selectExpr("false AS is_request", *RECENT_RATINGS.columns)
        return self.start(union_by_name(requests, ratings), **trigger)

    def step(self, draft: Draft, batch_df: DataFrame, batch_no: int) -> None:
        batch_ranges = (
            batch_df.groupBy("is_request")
            .agg(F.min("batch_no"), F.max("batch_no"))
            .dropna()
        )
        for is_request, min_batch, max_batch in batch_ranges.collect():
            event_type = "request" if is_request else "rating"
            prev_watermark = draft.info.get(f"open_{event_type}_batch", min_batch)
            draft.info[f"open_{event_type}_batch"] = max(prev_watermark, max_batch)
            if min_batch < prev_watermark:
                late_rows = batch_df.filter(
                    f"is_request = {is_request} AND batch_no < {prev_watermark}"
                )
                draft.append(
                    LATE_ARRIVALS,
                    late_rows.withColumn("reason", F.lit(f"late_{event_type}")),
                )
        request_watermark = draft.info.get("open_request_batch", "NULL")
        rating_watermark = draft.info.get("open_rating_batch", "NULL")

        predictions = predict(batch_df.filter("is_request"), self.model).selectExpr(
            "*", "NULL AS offer"
        )
        requests = draft.read(PENDING_REQUESTS).union(
            predictions.selectExpr(*PENDING_REQUESTS.columns)
        )
        new_ratings = usable_ratings(batch_df.filter("NOT is_request")).selectExpr(
            *RECENT_RATINGS.columns
        )
        ratings = draft.read(RECENT_RATINGS).union(new_ratings)
        retained_ratings = ratings.filter(
            f"(batch_no < {request_watermark}) IS NOT TRUE"
        )
        draft.meanwhile(draft.replace, RECENT_RATINGS, retained_ratings)

        request_keys = union_by_name(
            draft.read(PENDING_REQUESTS), batch_df.filter("is_request")
        ).select(*schemas.PAIR_KEY)
        candidates = lookup_join(
            ratings, request_keys.distinct(), schemas.PAIR_KEY, "inner"
        )
        joined = lookup_join(
            requests, self._first_ratings(candidates), [*schemas.PAIR_KEY, "batch_no"]
        )
        joined = materialize(joined.withColumn("offer", F.least("offer", "new_offer")))
        cutoff_batch = f"coalesce(offer.batch_no, batch_no + {self.patience}L)"
        is_final = f"({cutoff_batch} < {rating_watermark}) IS TRUE"
        draft.meanwhile(
            draft.replace, PENDING_REQUESTS, joined.filter(f"NOT ({is_final})")
        )
        draft.append(FEEDBACK, _to_feedback_rows(joined.filter(is_final)))

    def _first_ratings(self, ratings: DataFrame) -> DataFrame:
        """Return the earliest eligible rating for each user-item pair and request batch."""
        request_batch_expr = (
            f"explode(sequence(batch_no - {self.patience}L, batch_no)) AS batch_no"
        )
        candidates = ratings.selectExpr(
            *schemas.PAIR_KEY,
            "struct(batch_no, seq, rating) AS offer",
            request_batch_expr,
        )
        return candidates.groupBy(*schemas.PAIR_KEY, "batch_no").agg(
            F.expr("min(offer) AS new_offer")
        )

    def close(self) -> None:
        """Flush pending requests with their current match, if any. Call after both streams end."""
        draft = self.store.begin()
        pending = draft.read(PENDING_REQUESTS)
        draft.append(FEEDBACK, _to_feedback_rows(pending))
        draft.replace(PENDING_REQUESTS, pending.limit(0))
        draft.commit()


def _to_feedback_rows(requests: DataFrame) -> DataFrame:
    feedback_exprs = (
        "offer.batch_no AS feedback_batch",
        "offer.rating",
        "offer.rating - prediction AS err",
    )
    return requests.selectExpr("query_id", "prediction", *feedback_exprs)
