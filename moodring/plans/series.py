"""Source series: one row per key and date from overlapping snapshot and history files.

Precedence follows the files: the least file name (byte order), then the
least line, wins, even when its values are null.  Daily files are named by
run date, so the earliest daily file beats later ones and every daily file
beats the ``backfill`` history file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodring import DEFAULT_KEYS
from moodring.operators.precedence import keep_first
from moodring.operators.timeseries import (
    drop_missing,
    fill_zero,
    forward_fill,
    rolling_std,
    scale_to_max,
)
from moodring.sources.tables import SNAPSHOT_VALUES, batch_of, snapshot_rows

# Proxy order of the index: it fixes the stage-1 feature order and the output columns.
PROXIES = ["price_index", "volatility", "search_interest", "social_score",
           "dollar_volume", "active_addresses", "chain_usd"]

# Columns each source contributes to the panel.
PANEL_VALUES = {
    "market": ["price_index", "dollar_volume"],
    "onchain": ["active_addresses", "chain_usd"],
    "interest": ["search_interest"],
    "social": ["social_score"],
}


def source_series(files: DataFrame, source: str, values: Sequence[str] | None = None,
                  keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Deduplicated series of one source: ``keys, date, values``."""
    values = list(values if values is not None else SNAPSHOT_VALUES[source])
    rows = snapshot_rows(files, source, values, keys)
    return keep_first(rows, [*keys, "date"], ["file_name", "line_no"], keep=values)


def align_sources(spine: DataFrame, others: Sequence[DataFrame], keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Left-join secondary series onto the spine's dates; their other dates are dropped."""
    out = spine
    for other in others:
        out = out.join(other, [*keys, "date"], "left")
    return out


def aligned_sources(market: DataFrame, onchain: DataFrame, interest: DataFrame, social: DataFrame,
                    keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Market dates with the deduplicated on-chain, interest and social values, gaps left null."""
    series = {
        name: source_series(files, name, PANEL_VALUES[name], keys)
        for name, files in (("market", market), ("onchain", onchain), ("interest", interest), ("social", social))
    }
    return align_sources(series["market"], [series["onchain"], series["interest"], series["social"]], keys)


def build_panel(market: DataFrame, onchain: DataFrame, interest: DataFrame, social: DataFrame,
                keys: Sequence[str] = DEFAULT_KEYS, window: int = 30) -> DataFrame:
    """The aligned daily panel of seven scaled, filled proxies, from the four snapshot tables.

    Volatility is the trailing ``window``-row sample deviation of the unscaled
    price; rows without it are dropped before every proxy is scaled by its max
    over the surviving rows.  Search interest is then carried forward and all
    remaining gaps become 0.
    """
    series = [
        source_series(files, name, PANEL_VALUES[name], keys)
        for name, files in (("market", market), ("onchain", onchain), ("interest", interest), ("social", social))
    ]
    return panel_from_series(*series, keys=keys, window=window)


def panel_from_series(market: DataFrame, onchain: DataFrame, interest: DataFrame, social: DataFrame,
                      keys: Sequence[str] = DEFAULT_KEYS, window: int = 30) -> DataFrame:
    """:func:`build_panel` from series already deduplicated to one row per key and date."""
    return panel_from_aligned(align_sources(market, [onchain, interest, social], keys), keys, window)


def panel_from_aligned(aligned: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, window: int = 30) -> DataFrame:
    """:func:`build_panel` from market dates that already carry the values of all sources."""
    panel = rolling_std(aligned, "price_index", window, "volatility", keys)
    panel = drop_missing(panel, ["volatility"])
    panel = scale_to_max(panel, PROXIES, keys)
    panel = forward_fill(panel, ["search_interest"], keys)
    panel = fill_zero(panel, PROXIES)
    return panel.select(*keys, "date", *PROXIES)


def file_scan(files: DataFrame, source: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """All rows with a readable date, tagged with their batch (run date text or ``backfill``)."""
    values = SNAPSHOT_VALUES[source]
    rows = snapshot_rows(files, source, values, keys)
    return rows.select(*keys, batch_of("file_name", source).alias("batch"), "line_no", "date", *values)
