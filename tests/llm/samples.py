"""Sample documents for the corpus tests. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tastegrid.scaling.scratch import create_small_dataframe
from tests.support.spark import arrow_to_rows

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "n_words words lines windows kept score component_id row held_out ids tile group count content "
    "payload verdict failures fingerprint n_links position kind original tokens"
).split()


def prose(n_words: int, seed: int, syllables: str = "the an re ing ou st er nd") -> str:
    """Generate sentences of random synthetic words, one sentence per line."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for word in words
    )


def replace_random_words(text: str, n_changes: int, seed: int) -> str:
    """Replace `n_changes` randomly selected words with new, unique words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, "ONE\n"),
    (6, "12 345 ... !?"),
    (
        7,
        "\u00c9t\u00e9 \u00e9t\u00e9 e\u0301t\u00e9 \u0130stanbul \u039f\u0394\u039f\u03a3 it's",
    ),
    (
        8,
        "no\u00a0break\u2028here\x1f\x00 \U0001f600\U0001f600 \u65e5\u672c\u8a9e <|endoftext|>",
    ),
    (9, prose(40, seed=1)),
    (9, prose(40, seed=1)),
    (10, prose(30, seed=2)),
    (10, prose(35, seed=3)),
    (None, prose(40, seed=1)),
    (-(2**63), "x" * 5_000),
    (2**63 - 1, prose(40_000, seed=4)),
]


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("unrelated") for name in CONFLICTING_COLUMNS})


def make_docs_df(spark, rows, schema: str = "doc_id BIGINT, text STRING"):
    """Create a DataFrame coalesced to two partitions, with extra columns to expose name conflicts."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, schema).coalesce(2)
    )


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return arrow_to_rows(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )
