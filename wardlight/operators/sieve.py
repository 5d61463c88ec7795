"""Bloom filtering to drop most non-matching rows before a join shuffles them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.values import named

# Maximum number of 64-bit words to broadcast, one per row. Enough to filter on a few million keys.
_WORDS = 1 << 19


def bloom_filter_rows(
    rows: DataFrame, keys_df: DataFrame, columns: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose `columns` occur in `keys_df`, plus some false positives, without shuffling them.

    An exact join must follow. Each key sets two bits of one word. Any number of keys is supported, but the false
    positive rate grows with it. With `left_anti`, return the remaining rows, which are guaranteed not to match.
    """
    column_types = dict(rows.dtypes)
    key_hash = (
        "xxhash64("
        + ", ".join(
            f"try_cast({column} AS {column_types[column]})" for column in columns
        )
        + ")"
    )
    word_index = f"pmod({key_hash}, {_WORDS})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (52, 58)
    )
    bloom_filter_df = keys_df.groupBy(*named(_word=word_index)).agg(
        *named(_bits=f"bit_or({bit_mask})")
    )
    return rows.join(
        F.broadcast(bloom_filter_df),
        F.expr(f"_word = {word_index} AND (_bits | {bit_mask}) = _bits"),
        how,
    )
