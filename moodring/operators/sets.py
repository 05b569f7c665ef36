"""Set operations over snapshot batches."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Union-all by column name; a column absent from a batch becomes null (schemas drift between files)."""
    if not dfs:
        raise ValueError("union_batches needs at least one DataFrame")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
