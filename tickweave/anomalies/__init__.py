"""Labelled anomalies: shape definitions, placement and injection into time series."""
