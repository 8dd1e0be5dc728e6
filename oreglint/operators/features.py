"""The model feature table: sentiment features joined to price features per ticker-day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oreglint.operators import prices, sentiment


def sentiment_features(daily: DataFrame) -> DataFrame:
    """Daily rollup plus all sentiment features, gaps filled per ticker (then 0)."""
    panel = sentiment.sentiment_panel(daily)
    cols = [c for c in panel.columns if c not in ("ticker", "date")]
    return sentiment.forward_fill(panel, cols)


def feature_table(daily: DataFrame, price_panel: DataFrame | None,
                  benchmark: str = "MXB") -> DataFrame:
    """Sentiment and technical features inner-joined on (ticker, date).

    Without prices the sentiment features alone are returned.  Both sides are
    per-ticker-day panels already sorted by their windows on ``ticker``, so the
    join reuses that partitioning.
    """
    sent = sentiment_features(daily)
    if price_panel is None:
        return sent
    tech = prices.technical_features(price_panel, benchmark)
    return sent.join(tech, ["ticker", "date"], "inner")
