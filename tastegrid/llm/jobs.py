"""Built-in corpus jobs. Each takes a SparkSession and the directory of input tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm import bpe, language, licenses, likelihood, packing, quality
from tastegrid.llm.lattice import Vocabulary
from tastegrid.llm.sketches import SimilarityConfig
from tastegrid.llm.text_duplicates import find_near_duplicates
from tastegrid.llm.tokenizer import BroadcastTokenizer
from tastegrid.llm.vector_duplicates import find_near_duplicate_vectors
from tastegrid.llm.warc import pages
from tastegrid.scaling.scratch import materialize, new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return os.path.join(tokenizer_dir, name)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages with payload deduplication, then read the archive back and list them."""
    path = output_dir or new_scratch_path(spark)
    pages.archive_pages(read_table(spark, data_dir, "pages"), path)
    return pages.list_pages(spark, path)


ARCHIVE_PAGES_SQL = """
WITH payloads AS (SELECT page_id, url, coalesce(html, '') AS payload FROM pages),
ranked AS (
    SELECT *, strlen(payload) >= 1000 AND page_id < max(page_id) OVER equal AS revisits,
        max(page_id) OVER equal AS original
    FROM payloads WINDOW equal AS (PARTITION BY payload)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(revisits, 'revisit', 'response') AS record_type, if(revisits, original, NULL) AS refers_to,
    coalesce(url, 'about:blank') AS url
FROM ranked
"""


def find_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their word bigrams and mark one per cluster as kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def find_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings per label at 0.98 cosine similarity and mark one per cluster as kept."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def score_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score all documents with a subword model adapted on an 80% training split."""
    vocabulary = Vocabulary.from_sentencepiece(
        resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    return likelihood.score_documents(
        docs, vocabulary, held_out=_fold_predicate(1, of=5)
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the pieces with checksums."""
    tokenizer = BroadcastTokenizer(
        spark, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    sequences = packing.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer
    )
    return packing.explode_pieces(sequences).drop("tokens")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on a 75% split and predict the languages of all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_predicate(2, of=4)
    model = language.train_language_model(docs.filter(f"NOT ({held_out})"))
    predictions = language.identify_languages(docs, model)
    return predictions.selectExpr(
        "doc_id", f"{held_out} AS held_out", "* EXCEPT (doc_id)"
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses that it names or quotes."""
    scan_results = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scan_results.selectExpr(
        "* EXCEPT (matches)", "bigint(size(matches)) AS n_matches"
    )


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize quality metrics; apply the base and current policies to the failure bitmask."""
    metrics = materialize(
        quality.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )
    failures = F.col("failures")
    return metrics.select(
        "doc_id",
        *quality.METRIC_COLUMNS[:5],
        (~quality.BASE_POLICY.keeps(failures)).alias("base_failed"),
        quality.CURRENT_POLICY.keeps(failures).alias("kept"),
        failures,
        F.lit(quality.CURRENT_POLICY.version).alias("policy_version"),
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip all documents through the tokenizer and hash the token ids and decoded text."""
    tokenizer = BroadcastTokenizer(
        spark, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return encoded.select(
        "doc_id",
        F.expr("bigint(size(ids)) AS n_tokens"),
        F.expr("sha2(concat_ws(' ', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), tokenizer), 256).alias("decoded_sha256"),
    )


def _fold_predicate(fold: int, of: int) -> str:
    """Build a SQL predicate selecting one hash-based fold. A null `doc_id` matches no fold."""
    return f"crc32(string(doc_id)) % {of} <=> {fold}"
