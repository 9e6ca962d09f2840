"""Keyed-panel operators: latest versions, lags, HP trends and lag regressions."""
