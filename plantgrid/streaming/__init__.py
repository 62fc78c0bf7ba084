"""Structured Streaming versions of conversion, resampling, statistics and alerts."""
