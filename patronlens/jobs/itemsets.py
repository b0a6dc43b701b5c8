"""Frequent-itemset reports on CSV files of user-business interactions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.jobs.inputs import JobInputs
from patronlens.operators.interactions import IdKind
from patronlens.operators.itemsets import (
    build_basket_items,
    filter_baskets,
    mine_son_itemsets,
)
from patronlens.sources.csv_files import Dialect
from patronlens.sources.reports import write_itemsets
from patronlens.workspace import materialize_with_cleanup


def _filter_frequent(candidates: DataFrame) -> DataFrame:
    return candidates.where("is_frequent").drop("is_frequent")


def _mine_and_write(
    baskets: DataFrame,
    support: int,
    chunks: int,
    output_path: str,
    chunk_by: Column | None = None,
) -> DataFrame:
    candidates = materialize_with_cleanup(
        baskets.sparkSession,
        lambda: mine_son_itemsets(baskets, support, chunks, chunk_by),
    )
    write_itemsets(candidates, _filter_frequent(candidates), output_path)
    return candidates


def report_frequent_sets(
    spark: SparkSession,
    by: IdKind,
    support: int,
    input_path: str,
    output_path: str,
    *,
    chunks: int = 1,
    strict: bool = False,
    dialect: Dialect = "plain",
) -> DataFrame:
    """Write the frequent itemsets of businesses (baskets by user) or of users (baskets by business).

    The reported candidates are the itemsets that meet the scaled support threshold in any of the ``chunks`` chunks.
    Mining is distributed even with a single chunk, in which case the candidates are exactly the frequent itemsets.
    """
    interactions = JobInputs(spark, output_path, strict, dialect).csv(
        "interactions", input_path
    )
    return _filter_frequent(
        _mine_and_write(
            build_basket_items(interactions, by), support, chunks, output_path
        )
    )


def report_active_user_sets(
    spark: SparkSession,
    row_threshold: int,
    support: int,
    input_path: str,
    output_path: str,
    *,
    chunks: int = 1,
    strict: bool = False,
    dialect: Dialect = "plain",
) -> DataFrame:
    """Write the frequent itemsets of businesses among users with more than ``row_threshold`` rows."""
    interactions = JobInputs(spark, output_path, strict, dialect).csv(
        "interactions", input_path
    )
    return _filter_frequent(
        _mine_and_write(
            filter_baskets(interactions, row_threshold), support, chunks, output_path
        )
    )


def report_two_pass_sets(
    spark: SparkSession,
    by: IdKind,
    row_threshold: int,
    support: int,
    input_path: str,
    output_path: str,
    *,
    chunks: int = 2,
    strict: bool = False,
    dialect: Dialect = "plain",
) -> DataFrame:
    """Write the SON candidates and frequent itemsets for baskets with more than ``row_threshold`` rows.

    Baskets are assigned to chunks by the first character of their id, so the candidates are reproducible.
    Returns the candidates with their global ``support`` and an ``is_frequent`` flag.
    """
    interactions = JobInputs(spark, output_path, strict, dialect).csv(
        "interactions", input_path
    )
    baskets = (
        filter_baskets(interactions, row_threshold, by)
        if row_threshold
        else build_basket_items(interactions, by)
    )
    return _mine_and_write(baskets, support, chunks, output_path, F.ascii("basket_id"))
