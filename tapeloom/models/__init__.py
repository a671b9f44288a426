"""Prebuilt and trainable models for sentiment scoring, forecasting, clustering and factor analysis."""
