"""Compact surrogate keys for long ids, for steps that shuffle each id many times."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lpad, monotonically_increasing_id

from patronlens.operators.ranking import add_row_numbers
from patronlens.workspace import materialize


def _translate_columns(
    df: DataFrame, mapping: DataFrame, columns: tuple[str, ...], how: str
) -> DataFrame:
    result = df
    for column in columns:
        result = (
            result.join(mapping.toDF(column, "_new"), column, how)
            .drop(column)
            .withColumnRenamed("_new", column)
        )
    return result.select(*df.columns)


@dataclass(frozen=True)
class IdMapping:
    """A materialized ``table`` mapping each ``id`` to a surrogate key ``number``. Keys preserve order but may have gaps."""

    table: DataFrame

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> Self:
        """Build a mapping from the distinct non-null values in ``columns``."""
        ids = df.select(explode(array(*columns)).alias("id")).dropna().distinct()
        return cls(
            materialize(
                ids.orderBy("id").withColumn("number", monotonically_increasing_id())
            )
        )

    @classmethod
    def as_text(cls, df: DataFrame, column: str) -> Self:
        """Like :meth:`of` for a column of distinct ids, but with fixed-width hex strings as surrogate keys."""
        numbered = add_row_numbers(df.select(col(column).alias("id")), ["id"], "number")
        width = len(f"{numbered.count():x}")
        return cls(
            materialize(
                numbered.withColumn("number", lpad(F.hex("number"), width, "0"))
            )
        )

    def encode(self, df: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
        """Replace the ids in ``columns`` with surrogate keys. Unknown ids drop the row, or become null with ``"left"``."""
        return _translate_columns(df, self.table.select("id", "number"), columns, how)

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the surrogate keys in ``columns`` with the original ids."""
        return _translate_columns(
            df, self.table.select("number", "id"), columns, "inner"
        )

    def decode_many(self, df: DataFrame, *columns: str) -> DataFrame:
        """Like :meth:`decode` for far more rows than ids. Uses a shuffle hash join to avoid sorting the rows."""
        return _translate_columns(
            df, self.table.select("number", "id").hint("shuffle_hash"), columns, "inner"
        )
