"""Exact corpus-wide token counts, with lookups that scale to any vocabulary size.

The counts of the most frequent tokens serve nearly all lookups and are broadcast. The long tail grows with the corpus,
so it stays in a DataFrame that the remaining tokens are joined with. The cutoff affects the query plan, not the results.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log

from patronlens.llm.tasks import rebatch_by_size, make_text_udf
from patronlens.llm.words import ALPHANUMERIC_OR_MARKS, TokenizedTexts
from patronlens.workspace import materialize

# Maximum number of counts to collect and broadcast, at 12 bytes each.
MAX_BROADCAST_COUNTS = 1 << 20
# Log counts are stored as fixed-point multiples of this unit, so their sums do not depend on summation order.
LOG_UNIT = 2.0**-24
# Log counts are grouped into buckets of this width. Each bucket is broadcast entirely or not at all.
_BAND_WIDTH = 1 / 8
_COUNT_BATCH_BYTES = 1 << 24


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split ``texts`` into words and punctuation runs, lowercasing ASCII letters."""
    return TokenizedTexts.of(texts, ALPHANUMERIC_OR_MARKS, lower=True)


def count_tokens(texts: DataFrame) -> DataFrame:
    """Materialize the count ``n`` of each ``token`` in the ``text`` column, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _COUNT_BATCH_BYTES):
            tokens = pa.chunked_array(
                [tokenize(chunk["text"]).values() for chunk in rebatch_by_size([batch])]
            )
            yield pa.record_batch(tokens.value_counts().flatten(), ["token", "n"])

    return materialize(
        texts.mapInArrow(count_partition, "token binary, n bigint")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )


class FrequentTokenCounts(NamedTuple):
    """Lookup table of sorted 64-bit token ``hashes`` and their ``log_counts`` in units of :data:`LOG_UNIT`."""

    hashes: np.ndarray
    log_counts: np.ndarray

    def look_up(self, tokens: TokenizedTexts) -> tuple[np.ndarray, TokenizedTexts]:
        """Return each text's sum of log counts over the ``tokens`` found in this table, and the unmatched tokens."""
        hashes = tokens.hashes().view(np.int64)
        indices = np.searchsorted(self.hashes, hashes)
        is_found = indices < len(self.hashes)
        is_found[is_found] = self.hashes[indices[is_found]] == hashes[is_found]
        totals = np.zeros(len(tokens.counts), np.int64)
        np.add.at(
            totals,
            tokens.owners()[is_found],
            self.log_counts[indices[is_found]].astype(np.int64),
        )
        return totals, tokens.only(np.flatnonzero(~is_found))


def split_counts_by_frequency(
    counts: DataFrame, max_common: int = MAX_BROADCAST_COUNTS
) -> tuple[FrequentTokenCounts, DataFrame]:
    """Split ``counts`` into a lookup table of at most ``max_common`` top tokens and a DataFrame of the rest.

    The DataFrame has the columns ``token`` and ``log_count``. Tokens that occur only once are excluded from both,
    since their log count is zero.
    """
    log_count = F.round(log("n") / LOG_UNIT).cast("int")
    counts = counts.where("n > 1").select("token", log_count.alias("log_count"))
    bucket = floor(col("log_count") * (LOG_UNIT / _BAND_WIDTH))
    min_bucket, n_frequent = 0, 0
    for bucket_id, bucket_size in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if (n_frequent := n_frequent + bucket_size) > max_common:
            min_bucket = bucket_id + 1
            break
    hash_udf = make_text_udf(
        lambda tokens: pa.array(tokenize(tokens).hashes().view(np.int64)), "bigint"
    )
    frequent_counts = counts.where(bucket >= min_bucket).select(
        hash_udf("token"), "log_count"
    )
    hashes, log_counts = (
        column.to_numpy() for column in frequent_counts.toArrow().columns
    )
    order = np.argsort(hashes)
    return FrequentTokenCounts(hashes[order], log_counts[order]), counts.where(
        bucket < min_bucket
    )
