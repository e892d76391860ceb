"""Four-stage pipeline from raw documents to packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last are filters that return rows unmodified. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.llm import jobs, language, packing, quality, text_duplicates
from tastegrid.llm.tokenizer import BroadcastTokenizer
from tastegrid.scaling.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the `lang` labels and drop texts in none of those languages.

    Null texts and texts without letters are dropped. Labelled and unlabelled rows are both scored.
    """
    return language.filter_by_language_confidence(
        docs, language.train_language_model(docs)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return quality.filter_by_policy(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents sharing an id or 80% of their 5-word shingles; keep the lowest id."""
    return text_duplicates.drop_near_duplicates(docs)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the pieces with their ids."""
    tokenizer = BroadcastTokenizer(
        spark, jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    )
    return packing.explode_pieces(packing.pack_documents(docs, tokenizer))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared scratch storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
