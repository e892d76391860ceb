"""SparkSession and DataFrame test helpers."""

from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from tastegrid import Model, Settings, schemas
from tastegrid.scaling.scratch import create_small_dataframe


@contextmanager
def session_settings(spark, settings):
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_rows(df) -> list[tuple]:
    return arrow_to_rows(df.toArrow())


def arrow_to_rows(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def create_rating_log(spark, *rows):
    """Create a DataFrame from `(user_id, item_id, batch_no, seq, rating)` rows."""
    return create_small_dataframe(spark, rows, schemas.RATINGS_SCHEMA)


def create_model(spark, vectors: dict, **settings) -> Model:
    """Create a model from a `{(side, id): vector}` mapping."""
    rows = [(*key, [float(x) for x in vector]) for key, vector in vectors.items()]
    rank = len(rows[0][2])
    return Model(
        create_small_dataframe(spark, rows, schemas.FACTORS_SCHEMA),
        Settings(rank=rank, **settings),
    )


def get_final_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark, action) -> int:
    """Run an action and return the total shuffle bytes written by its jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def measure_output_bytes(spark, action) -> int:
    """Run an action and return the total bytes its jobs write to tables."""
    return sum(stage.outputBytes() for stage in _run_and_get_stages(spark, action))


def _run_and_get_stages(spark, action) -> list:
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Long sessions evict skipped stages first. They ran no tasks, so they wrote nothing.
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def read_text_lines(output_dir: Path) -> list[str]:
    """Recursively read the lines of all Spark part files in a directory, in path order."""
    files = sorted(output_dir.rglob("part-*"))
    return [line for file in files for line in file.read_text().splitlines()]
