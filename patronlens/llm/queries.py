"""Queries that run each corpus operator over a full table in a data directory, with production parameters.

Large outputs, such as cleaned texts and token ids, are reported as digests so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    trim,
)

from patronlens.llm.decontamination import Benchmark
from patronlens.llm.exact_dedup import find_exact_duplicates, normalize_whitespace
from patronlens.llm.html_extraction import extract_main_text
from patronlens.llm.license_scan import distinct_labels, scan_licenses
from patronlens.llm.masked_lm import score_documents, train_masked_model
from patronlens.llm.packing import pack_documents
from patronlens.llm.quality import fit_quality_model, score_quality
from patronlens.llm.rule_ensemble import RuleEnsemble
from patronlens.llm.simhash import find_near_duplicates
from patronlens.llm.substring_dedup import remove_repeated_passages
from patronlens.llm.token_files import read_token_files, write_token_files
from patronlens.llm.tokenization import Encoder
from patronlens.llm.url_filter import filter_urls
from patronlens.workspace import new_scratch_path

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
PACKING_TOKENIZER = "word_bpe_49k.json"
EXPORT_TOKENIZER = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_encoder(file_name: str, tokenizer_dir: str | None = None) -> Encoder:
    """Load an encoder from a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the labels in ``data_dir``, holding out a fixed 20% for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text after whitespace normalization."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under :data:`URL_RULES`. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and its connected component at Hamming distance 2."""
    components = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 20 or more words that occur earlier, and return word counts and a digest per document."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_words=20
    )
    digest = sha2(trim(normalize_whitespace("text")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a model trained on all documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_documents(documents, train_masked_model(documents))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a 10-gram of a benchmark item, or in a full match of a shorter item."""
    benchmark = Benchmark(read_corpus_table(spark, data_dir, "benchmark"), min_words=10)
    return benchmark.remove_leaks(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the model from :func:`train_quality_model`, and flag the holdout set."""
    scored = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        train_quality_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each piece."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        documents, load_encoder(PACKING_TOKENIZER), capacity=2048
    ).drop("ids")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document's token ids through compressed files and return their position and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        load_encoder(EXPORT_TOKENIZER),
        path,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. Base labels come from plain mentions of MIT, Apache and GPL licenses."""
    mentions = F.filter("matches", lambda match: match["evidence"] == "mention")
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(mentions).cast("bigint").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        array_join(distinct_labels(mentions), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )
