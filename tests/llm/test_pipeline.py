import corpus_pipeline
from tests.llm.samples import make_docs_df, replace_random_words, prose
from tests.llm.test_packing import check_and_get_sequence_lengths
from tests.support.spark import collect_rows

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


def run_pipeline(spark, data_dir, rows):
    make_docs_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_pipeline_filters_at_each_stage_and_packs_remaining_docs(
    spark, tmp_path, library, monkeypatch
):
    original = prose(300, seed=1)
    other_language = prose(200, 2, "sch ung ei ber keit en ge")
    clean_rows = [
        (1, original, "aa"),
        (2, other_language, "bb"),
        (3, prose(9_000, seed=3), None),
        (4, replace_random_words(original, 15, seed=4), "aa"),
        (None, prose(50, seed=5), "aa"),
    ]
    dropped_by_stage = {
        "language_id": [(10, None, "aa"), (11, "12 345 6789", None), (12, "", "bb")],
        "quality_rules": [(0, original.upper(), "aa"), (21, "far too short", "aa")],
        "near_dedup": [
            (30, original, "aa"),
            (31, replace_random_words(other_language, 2, 6), "bb"),
            clean_rows[2],
        ],
    }
    stage_inputs = {}

    def spy_on_stage(name, stage):
        return name, lambda spark, docs_df, data_dir: stage(
            spark, stage_inputs.setdefault(name, docs_df), data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    pieces_df = run_pipeline(
        spark,
        tmp_path,
        [*clean_rows, *(row for rows in dropped_by_stage.values() for row in rows)],
    )

    check_and_get_sequence_lengths(
        collect_rows(pieces_df), [row[:2] for row in clean_rows], library, capacity=4096
    )
    row_counts = [docs_df.count() for docs_df in stage_inputs.values()]
    assert [a - b for a, b in zip(row_counts, row_counts[1:])] == [
        len(rows) for rows in dropped_by_stage.values()
    ]
    assert len({tuple(docs_df.columns) for docs_df in stage_inputs.values()}) == 1


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).isEmpty()
