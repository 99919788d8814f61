"""Forecasting and clustering models trained on the served data."""
