"""Precedence: keep one whole row per group, chosen by an explicit order.

``dropDuplicates`` keeps an arbitrary row; these operators keep a defined one.
They are aggregates over a packed struct whose leading fields are the sort
keys, so Spark combines map-side before the shuffle and a hot group never
has to be gathered whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodring.functions import descending_key


def keep_first(df: DataFrame, group: Sequence[str], order: Sequence[str],
               descending: Sequence[str] = (), keep: Sequence[str] | None = None) -> DataFrame:
    """One row per ``group``: the first by ``order``, nulls included in the kept values.

    ``order`` columns sort ascending unless named in ``descending``.  ``keep``
    limits the carried columns (default: every non-group column).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    group = list(group)
    kept = [c for c in (keep if keep is not None else df.columns) if c not in group]
    sort_keys = [
        (descending_key(c, types[c]) if c in descending else F.col(c)).alias(f"k{i}")
        for i, c in enumerate(order)
    ]
    packed = F.struct(*sort_keys, F.struct(*kept).alias("row"))
    return (
        df.groupBy(*group)
        .agg(F.min(packed).alias("first"))
        .select(*group, *[F.col(f"first.row.{c}").alias(c) for c in kept])
    )


def stitch_chunks(chunks: DataFrame, group: Sequence[str], chunk_col: str = "chunk_end") -> DataFrame:
    """Merge overlapping range chunks: per ``group`` the row of the newest chunk wins, nulls included."""
    return keep_first(chunks, group, [chunk_col], descending=[chunk_col])
