"""DataFrame -> DataFrame operators: bars, candles, merges, retention, rollups, audits."""
