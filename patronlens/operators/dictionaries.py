"""Dictionary encoding of string ids as dense integer indexes.

The dictionaries are a single table of ``id_kind`` ('user' or 'business'), ``id`` and ``idx``. Each kind is
indexed consecutively from 0.
"""

from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)

from patronlens.operators.interactions import (
    ID_KINDS,
    PAIR_KEY,
    IdKind,
    select_id_kind,
    unpivot_ids,
    drop_null_ids,
)
from patronlens.operators.ranking import add_row_numbers
from patronlens.workspace import run_in_parallel, materialize

SCHEMA = "id_kind string, id string, idx bigint"


def _distinct_ids(interactions: DataFrame) -> DataFrame:
    return unpivot_ids(drop_null_ids(interactions)).distinct()


def build_dictionaries(interactions: DataFrame) -> DataFrame:
    """Assign indexes to users and to businesses in id order."""
    return add_row_numbers(_distinct_ids(interactions), ["id"], "idx", by=["id_kind"])


def build_new_entries(dictionaries: DataFrame, interactions: DataFrame) -> DataFrame:
    """Build entries for ids missing from ``dictionaries``, indexed in id order after the existing indexes."""
    new_ids = _distinct_ids(interactions).join(
        dictionaries, ["id_kind", "id"], "left_anti"
    )
    # One row per id kind, so it is safe to broadcast.
    next_indexes = dictionaries.groupBy("id_kind").agg(
        (F.max("idx") + 1).alias("next_free")
    )
    return (
        add_row_numbers(new_ids, ["id"], "idx", by=["id_kind"])
        .join(broadcast(next_indexes), "id_kind", "left")
        .select(
            "id_kind", "id", (col("idx") + coalesce("next_free", lit(0))).alias("idx")
        )
    )


def extend_dictionaries(dictionaries: DataFrame, interactions: DataFrame) -> DataFrame:
    """Append the new ids in ``interactions`` to ``dictionaries``. Existing ids keep their indexes."""
    return dictionaries.unionByName(build_new_entries(dictionaries, interactions))


def _select_id_mapping(dictionaries: DataFrame, kind: IdKind) -> DataFrame:
    return select_id_kind(dictionaries, kind).select(
        f"{kind}_id", col("idx").alias(f"{kind}_idx")
    )


def encode_ids(
    df: DataFrame, dictionaries: DataFrame, kinds: tuple[IdKind, ...] = ID_KINDS
) -> DataFrame:
    """Add ``user_idx`` for ``user_id``, and likewise for businesses. Rows with an unknown id are dropped."""
    for kind in kinds:
        df = df.join(_select_id_mapping(dictionaries, kind), f"{kind}_id")
    return df


def decode_ids(
    df: DataFrame, dictionaries: DataFrame, kinds: tuple[IdKind, ...] = ID_KINDS
) -> DataFrame:
    """Add ``user_id`` for ``user_idx``, and likewise for businesses."""
    for kind in kinds:
        df = df.join(_select_id_mapping(dictionaries, kind), f"{kind}_idx")
    return df


def encode_inputs(train: DataFrame, pairs: DataFrame) -> list[DataFrame]:
    """Materialize the ratings and pairs with order-preserving integer ids. Rows with a null id are dropped."""
    ids = _distinct_ids(train.select(*PAIR_KEY).union(pairs.select(*PAIR_KEY))).orderBy(
        "id"
    )
    indexes = materialize(ids.withColumn("idx", monotonically_increasing_id()))

    def encode(df: DataFrame) -> DataFrame:
        other_cols = df.drop(*PAIR_KEY).columns
        df = encode_ids(df, indexes).select("user_idx", "business_idx", *other_cols)
        return materialize(df.toDF(*PAIR_KEY, *other_cols))

    ratings = train.select(*PAIR_KEY, "stars", *{"row_id"}.intersection(train.columns))
    return run_in_parallel(
        train.sparkSession, lambda: encode(ratings), lambda: encode(pairs)
    )


def with_integer_ids(predict: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a predictor that shuffles many rows per rating so that it runs on order-preserving integer ids."""

    @wraps(predict)
    def wrapper(
        train: DataFrame, pairs: DataFrame, *args: Any, **kwargs: Any
    ) -> DataFrame:
        if all(
            dict(df.dtypes)[name] == "bigint"
            for df in (train, pairs)
            for name in PAIR_KEY
        ):
            return predict(train, pairs, *args, **kwargs)
        inputs = encode_inputs(
            train, pairs.select(*PAIR_KEY, struct("*").alias("asked"))
        )
        predictions = predict(*inputs, *args, **kwargs)
        return predictions.select(
            "asked.*", *predictions.drop("asked", *PAIR_KEY).columns
        )

    return wrapper
