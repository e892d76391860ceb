import random

import pytest

from tastegrid.llm import jobs
from tastegrid.llm.license_templates import PHRASES, TEMPLATES
from tastegrid.llm.licenses import containment_join, scan_licenses
from tastegrid.scaling.scratch import create_small_dataframe
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCS, make_docs_df, stored
from tests.support.compare import assert_rows_equal

# Synthetic notices based on standard license wording.
WRAPPED_MIT = """Notes.
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this library and associated documentation files (the "Software"), to deal
 * in the Software without restriction.
"""
NOTICES = [
    WRAPPED_MIT,
    "MIT-License mit\nLICENSE; Apache_License, general public license",
    "ends with mit",
    "license starts, mit\u00e9 license, permit license",
    "All rights.\nReserved. All\n\nrights reserved",
    "All rights reserved.\r\nAll rights reserved.",
    "Licensed under CC BY-NC 4.0.",
]


def expected_scan(docs) -> list[tuple]:
    return [
        (i, *brute_force.license_scan(text, TEMPLATES, PHRASES)) for i, text in docs
    ]


@pytest.mark.parametrize("percent", [34, 80, 100])
def test_containment_join_has_no_missing_or_duplicate_pairs(spark, percent):
    rng = random.Random(percent)

    def sample_tokens(size: int) -> set[int]:
        return set(
            rng.choices(range(20), [1 / (1 + token) for token in range(20)], k=size)
        )

    templates = [
        set(range(20)),
        *(sample_tokens(rng.randint(1, 15)) for _ in range(25)),
    ]
    blocks = [
        (block_id, list(sample_tokens(rng.randint(0, 40)))) for block_id in range(200)
    ]
    expected = [
        (block_id, template_id, len(template.intersection(tokens)) / len(template))
        for block_id, tokens in blocks
        for template_id, template in enumerate(templates)
        if 100 * len(template.intersection(tokens)) >= percent * len(template)
    ]
    df = create_small_dataframe(spark, blocks, "n INT, tokens ARRAY<INT>")
    assert_rows_equal(containment_join(df, templates, percent).drop("tokens"), expected)


def test_scan_matches_brute_force_on_notices_and_edge_cases(spark):
    docs = [*EDGE_CASE_DOCS, *enumerate(NOTICES, 100), (100, WRAPPED_MIT)]
    result = scan_licenses(make_docs_df(spark, docs))
    assert_rows_equal(
        result.selectExpr("* EXCEPT (matches)", "size(matches)"), expected_scan(docs)
    )
    mit_matches = result.filter("doc_id = 100").selectExpr(
        "base_labels", "inline(matches)"
    )
    assert_rows_equal(mit_matches, [("", 1, 29, "mit", 25 / 27)] * 2)


def test_handles_empty_input_and_no_templates(spark):
    assert scan_licenses(make_docs_df(spark, [])).isEmpty()
    result = scan_licenses(
        make_docs_df(spark, [(1, "MIT License")]), templates=[], phrases={}
    )
    assert_rows_equal(result, [(1, 2, 0, None, None, "", "", 0.0, [])])


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(make_docs_df(spark, []), templates=[("mit", "MIT")])


def test_job_matches_brute_force_scan(spark, medium_dir):
    docs = stored(medium_dir, "documents", "doc_id", "text")
    assert_rows_equal(jobs.scan_licenses(spark, medium_dir), expected_scan(docs))
