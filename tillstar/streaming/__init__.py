"""Structured Streaming: the sales feed as a stream of arriving CSV files."""
