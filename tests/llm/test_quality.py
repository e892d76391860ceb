import random
import re

from pyspark.sql import functions as F

from tastegrid.llm import jobs, quality
from tastegrid.llm.quality import METRIC_COLUMNS, RULES, QualityPolicy, rule_bitmask
from tastegrid.scaling.scratch import create_small_dataframe
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCS, make_docs_df, prose, stored
from tests.support.compare import assert_rows_equal
from tests.support.spark import get_final_plan, collect_rows

CLEAN_TEXT = prose(100, seed=7)

# Synthetic low-quality texts, keyed by the single rule that each one fails.
LOW_QUALITY_TEXTS = {
    "too_short": prose(19, seed=7),
    "repeated_passages": CLEAN_TEXT.replace("\n", " ") * 2,
    "repeated_lines": "".join(
        f"{' '.join(prose(9, n).split())}\nmenu\nmenu\n" for n in range(9)
    ),
    "many_symbols": CLEAN_TEXT.replace(" ", "| "),
    "few_letters": " ".join(map(str, range(1000, 1030))),
    "shouting": CLEAN_TEXT.upper(),
    "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
    "long_words": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "short_lines": CLEAN_TEXT.replace(" ", "\n"),
    "insults": f"{CLEAN_TEXT} Stupid idiot!",
}


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "a\n", "\r\n", "\t", "#\U0001f600 "]
    texts = [
        "".join(rng.choices(parts, [9, 6, 2, 1, 1, 1], k=n % 90)) for n in range(400)
    ]
    docs = [*EDGE_CASE_DOCS, (11, "again " * 50_000), *enumerate(texts, 100)]
    metrics_df = quality.compute_quality_metrics(make_docs_df(spark, docs)).select(
        "doc_id", *METRIC_COLUMNS[:5]
    )
    assert_rows_equal(
        metrics_df, [(i, *brute_force.base_measurements(text)) for i, text in docs]
    )


def test_each_rule_sets_its_own_bit_without_python_udf_or_shuffle(spark):
    docs = [
        (0, CLEAN_TEXT),
        *((rule_bitmask([rule]), LOW_QUALITY_TEXTS[rule]) for rule in RULES),
    ]
    metrics_df = quality.compute_quality_metrics(make_docs_df(spark, docs))
    assert_rows_equal(
        metrics_df.select("doc_id", "failures"), [(mask, mask) for mask, _ in docs]
    )
    assert not re.search("Python|Arrow|Exchange", get_final_plan(metrics_df))


def test_counts_insults_regardless_of_case_and_punctuation(spark):
    # The abusive text is synthetic test data.
    insult_counts = {
        "idiot idiot idiot": 3,
        "IDIOT mOrOn LOSERS": 3,
        "idiot? idiots! moron###": 3,
        "\"jerk\" ('scum') \u201closer\u201d": 3,
        "stupid,stupid/idiot-moron": 4,
        "Idiot; idiotic oxymoron": 1,
        "jerky scum_bag idiot2 \u00e9idiot": 0,
    }
    docs_df = make_docs_df(
        spark, [(i, f"{prefix} {CLEAN_TEXT}") for i, prefix in enumerate(insult_counts)]
    )
    metrics_df = quality.compute_quality_metrics(docs_df).select(
        "doc_id", "n_insults", "failures"
    )
    expected = [
        (i, n, rule_bitmask(["insults"]) * (n >= 2))
        for i, n in enumerate(insult_counts.values())
    ]
    assert_rows_equal(metrics_df, expected)
    assert_rows_equal(quality.filter_by_policy(docs_df).select("doc_id"), [(5,), (6,)])


def test_custom_insults_match_literally_and_case_insensitively(spark):
    # The insults are synthetic test data.
    docs_df = make_docs_df(
        spark, enumerate(["GR\u00dcX gr\u00fcx?", "(z.$$) Z.$$", "zo$$ - gr", None])
    )
    metrics_df = quality.compute_quality_metrics(
        docs_df, insults=["Gr\u00fcx", "z.$$", ""]
    )
    assert_rows_equal(
        metrics_df.select("doc_id", "n_insults"), [(0, 2), (1, 2), (2, 0), (3, 0)]
    )


def test_custom_insults_override_default_list(spark):
    # The insults are synthetic test data that stand in for another language.
    docs_df = make_docs_df(
        spark,
        [(0, LOW_QUALITY_TEXTS["insults"]), (1, f"{CLEAN_TEXT} D'orp, gr\\\u00fcx!")],
    )
    filtered_df = quality.filter_by_policy(docs_df, insults=["d'orp", "gr\\\u00fcx"])
    assert_rows_equal(filtered_df.select("doc_id"), [(0,)])
    assert_rows_equal(
        quality.compute_quality_metrics(docs_df, insults=[]).select("n_insults"),
        [(0,), (0,)],
    )


def test_filter_computes_metrics_once_and_preserves_columns(spark):
    texts = (
        CLEAN_TEXT,
        LOW_QUALITY_TEXTS["long_words"],
        LOW_QUALITY_TEXTS["shouting"],
        None,
    )
    docs_df = make_docs_df(spark, zip([0, 0, 1, 1], texts))
    filtered_df = quality.filter_by_policy(docs_df)
    assert_rows_equal(filtered_df, collect_rows(docs_df.filter("doc_id = 0")))
    assert get_final_plan(filtered_df).count("xxhash64") == 1


def test_ablation_counts_docs_recovered_by_disabling_each_rule(spark):
    policy = QualityPolicy(7, fatal=["too_short"], minor=["short_words", "short_lines"])
    short_bit, words_bit, lines_bit = (
        rule_bitmask([rule]) for rule in (*policy.fatal, *policy.minor)
    )
    masks = [
        0,
        short_bit,
        short_bit,
        words_bit,
        words_bit | lines_bit,
        short_bit | words_bit | lines_bit,
    ]
    metrics_df = create_small_dataframe(
        spark, [(mask, 10) for mask in masks], "failures BIGINT, n_words BIGINT"
    )
    ablations_df = quality.ablate_rules(metrics_df, [policy])
    expected = [
        (7, "too_short", 2, 3, 2, 20, short_bit, short_bit | words_bit | lines_bit),
        (
            7,
            "short_lines",
            2,
            2,
            1,
            10,
            words_bit | lines_bit,
            short_bit | words_bit | lines_bit,
        ),
        (7, "shouting", 2, 0, 0, 0, None, None),
    ]
    assert_rows_equal(
        ablations_df.filter(F.col("rule").isin([row[1] for row in expected])), expected
    )
    assert quality.ablate_rules(
        quality.compute_quality_metrics(make_docs_df(spark, []))
    ).isEmpty()


def test_quality_job_keeps_clean_docs_and_drops_most_low_quality_docs(
    spark, medium_dir
):
    rows = sorted(collect_rows(jobs.evaluate_quality(spark, medium_dir)))
    docs = stored(medium_dir, "documents", "doc_id", "text")
    assert [row[:6] for row in rows] == [
        (i, *brute_force.base_measurements(t)) for i, t in docs
    ]
    assert all(row[6] == (row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in rows)
    assert not any(row[6] and row[7] for row in rows)

    is_kept_by_id = {row[0]: row[7] for row in rows if not row[6]}
    labels = stored(medium_dir, "labels", "doc_id", "quality", "toxic")
    labels = [row for row in labels if row[0] in is_kept_by_id]
    assert all(
        is_kept_by_id[i]
        for i, is_high_quality, is_toxic in labels
        if is_high_quality and not is_toxic
    )
    low_quality_keep_flags = [
        is_kept_by_id[i] for i, is_high_quality, _ in labels if not is_high_quality
    ]
    assert sum(low_quality_keep_flags) < 0.1 * len(low_quality_keep_flags)
