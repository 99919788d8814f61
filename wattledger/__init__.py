"""Ingest day-ahead electricity market data with Spark, store every revision and serve the latest."""
