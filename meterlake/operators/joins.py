"""Join helpers that broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count and size of a dimension that is broadcast; bigger sides go through a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None) -> DataFrame:
    """Hint a broadcast only when the row count is known or counted to be small; otherwise let Spark
    (and AQE, from runtime statistics) pick the join.

    The check runs on the dimension alone and stops after ``max_rows + 1`` rows, so it is cheap. Columns of fixed
    width count 8 bytes; others are measured.
    """
    if rows is None:
        wide = [F.octet_length(F.col(f"`{f.name}`") if f.dataType.typeName() in ("string", "binary") else F.to_json(F.struct(f"`{f.name}`")))
                for f in df.schema.fields if f.dataType.typeName() in ("string", "binary", "array", "map", "struct")]
        size = sum((F.coalesce(w, F.lit(0)) for w in wide), F.lit(8 * len(df.columns)))
        rows, held = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
        if held > BROADCAST_MAX_BYTES:
            return df
    return F.broadcast(df) if rows <= max_rows else df
