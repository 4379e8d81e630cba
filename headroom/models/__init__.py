"""Fitted models for baselines, indices, forecasting, peer grouping and data repair."""
