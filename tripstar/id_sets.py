"""Compact id sets for efficiently filtering large tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr

from tripstar.scratch import materialize

_WORD_INDEX_EXPR = "shiftright(id, 6)"
_BIT_MASK_EXPR = "shiftleft(1L, int(id & 63))"


class IdBitmap:
    """A bitmap of a DataFrame's ``id`` values, stored as 64-bit words with one bit per id.

    An upload's fact ids are dense, so a bitmap of millions of ids can still be broadcast, avoiding
    a shuffle of the filtered table. A bitmap too large to broadcast falls back to a shuffle join.
    """

    def __init__(self, rows: DataFrame):
        grouped = rows.groupBy(expr(_WORD_INDEX_EXPR).alias("_word"))
        self._words = materialize(
            grouped.agg(bit_or(expr(_BIT_MASK_EXPR)).alias("_bits"))
        )

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``id`` is in the bitmap (semi join)."""
        return self._join(rows, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``id`` is not in the bitmap (anti join)."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(
            self._words,
            expr(f"{_WORD_INDEX_EXPR} = _word AND (_bits & {_BIT_MASK_EXPR}) != 0"),
            how,
        )
