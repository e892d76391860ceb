"""End-to-end tests of the public API and CLI, from file and stream inputs to predictions."""

import numpy as np
import pytest
from tastegrid.cli import main
from tests.support import brute_force
from tests.support.jobs import check_result
from tests.support.spark import read_text_lines

RANK = 4
EVENTS_SCHEMA = "seq BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE"
BATCHES = [
    [(0, 0, 5.0), (0, 11, 3.0), (25, 0, 4.0)],
    [(0, 0, 1.0), (25, 0, 0.0), (2**40, 11, 2.0)],
    [(3, 37, 4.0), (3, 37, 2.0), (0, 37, 5.0)],
]


def compute_expected_vectors(*batches):
    vectors, ratings = {}, {}
    for batch in batches:
        ratings.update({row[:2]: row[2] for row in batch})
        observed = {pair: rating for pair, rating in ratings.items() if rating}
        brute_force.run_pass(
            brute_force.init_missing_vectors(vectors, observed, RANK), observed
        )
    return vectors


def write_file(path, rows):
    path.parent.mkdir(exist_ok=True)
    lines = (
        "\t".join(map(str, [u + 1, i + 1, *map(int, rest)])) for u, i, *rest in rows
    )
    path.write_text("".join(f"{line}\r\n" for line in lines))
    return path.parent


def test_cli_model_lifecycle(spark, tmp_path, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.split()

    model_dir = tmp_path / "model"
    train_rows = BATCHES[0] + BATCHES[1]
    history_dir = write_file(tmp_path / "history" / "ratings.txt", train_rows)
    _, rmse = run_cli(
        "train",
        history_dir,
        model_dir,
        "--batch-size",
        3,
        "--warm-up",
        1,
        "--rank",
        RANK,
    )
    assert float(rmse) == pytest.approx(
        brute_force.rmse(compute_expected_vectors(*BATCHES[:2]), train_rows)[1]
    )

    with pytest.raises(SystemExit, match="other ratings"):
        run_cli(
            "train",
            write_file(tmp_path / "other" / "ratings.txt", BATCHES[2]),
            model_dir,
        )
    run_cli(
        "watch",
        write_file(tmp_path / "inbox" / "new.txt", BATCHES[2]),
        model_dir,
        "--once",
    )
    run_cli("refine", model_dir)
    vectors = compute_expected_vectors(*BATCHES, [], [])
    (rmse,) = run_cli("rmse", history_dir, model_dir)
    assert float(rmse) == pytest.approx(brute_force.rmse(vectors, train_rows)[1])

    requests_dir = write_file(tmp_path / "requests" / "asked.txt", [(3, 11), (8, 11)])
    with pytest.raises(SystemExit, match="no model"):
        run_cli("predict", requests_dir, tmp_path / "mistyped", tmp_path / "batch")
    run_cli("predict", requests_dir, model_dir, tmp_path / "batch")
    run_cli("serve", requests_dir, model_dir, tmp_path / "live", "--once")
    for output_dir in tmp_path / "batch", tmp_path / "live" / "text":
        known, unknown = (
            line.split("\t") for line in sorted(read_text_lines(output_dir))
        )
        assert list(map(float, known)) == pytest.approx(
            [4, 12, brute_force.score(vectors, 3, 11)]
        )
        assert unknown == ["9", "12", ""]

    run_cli(
        "serve",
        requests_dir,
        model_dir,
        tmp_path / "cold",
        "--once",
        "--cold-start",
        "init",
    )
    cold_start_score = brute_force.seeded("u", 8, RANK) @ vectors["v", 11]
    assert float(
        max(read_text_lines(tmp_path / "cold" / "text")).split()[2]
    ) == pytest.approx(cold_start_score)

    run_cli("export-factors", model_dir, tmp_path / "factors")
    exported = [
        line.split()[1].split(",")
        for line in read_text_lines(tmp_path / "factors" / "text")
    ]
    assert np.allclose(
        np.array(exported, float), [vectors[key] for key in sorted(vectors)]
    )
    run_cli("export-scores", model_dir, tmp_path / "matrix")
    assert len(read_text_lines(tmp_path / "matrix" / "scores")) == 4

    assert run_cli("ingest", history_dir, tmp_path / "table") == ["6"]
    with pytest.raises(SystemExit, match="asked.txt line 1"):
        run_cli("validate", requests_dir, tmp_path / "report")


def test_cli_runs_builtin_job_by_name(spark, small_dir, tmp_path):
    main(["run", "predict_batch", small_dir, str(tmp_path)])
    check_result(
        "predict_batch", spark.read.parquet(str(tmp_path / "result")), small_dir
    )
    with pytest.raises(SystemExit, match="no training settings"):
        main(["run", "predict_batch", small_dir, str(tmp_path), "--rank", "3"])
