"""Structured Streaming jobs. None uses a watermark, so late rows are never dropped."""
