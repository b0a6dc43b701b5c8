"""Pipeline from raw documents to packed training sequences. This module is part of ``patronlens.llm``.

Each stage takes the output of the previous stage. All stages except the last return a subset of their input
rows with every column unchanged, including any extra columns. Null text is treated as empty, text is never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from patronlens.llm.decontamination import Benchmark
from patronlens.llm.exact_dedup import drop_exact_duplicates
from patronlens.llm.packing import pack_documents
from patronlens.llm.quality import drop_low_quality
from patronlens.llm.queries import (
    PACKING_TOKENIZER,
    load_encoder,
    train_quality_model,
    read_corpus_table,
)
from patronlens.llm.simhash import drop_near_duplicates
from patronlens.workspace import (
    freeing_shuffles,
    materialize,
    new_scratch_path,
    scratch_scope,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows accepted by a classifier trained on the labelled documents in ``sf_dir``, regardless of id."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts within SimHash distance 2 and keep one row per cluster with the smallest id (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark passage. They are dropped whole because answers appear near questions."""
    return Benchmark(
        read_corpus_table(spark, sf_dir, "benchmark"), min_words=10
    ).drop_leaking(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, regardless of id, into 2,048-token sequences and return each chunk's token ids and position."""
    return pack_documents(docs, load_encoder(PACKING_TOKENIZER), capacity=2048)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :data:`STAGES` on the documents in ``sf_dir``, materializing each result and freeing intermediate data."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark), freeing_shuffles(spark):
            docs = materialize(stage(spark, docs, sf_dir), path)
    return docs
