"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fixed lookups (countries, SIC codes) hold a few hundred rows and do not grow
# with the data; anything larger is joined by the ordinary shuffle path.
LOOKUP_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it provably holds at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows. Above the bound the frame is
    returned unmarked, and Spark joins it by shuffle (adaptive execution may
    still broadcast it from runtime statistics).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
