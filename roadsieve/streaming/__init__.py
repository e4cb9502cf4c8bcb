"""Structured Streaming jobs. None uses a watermark, because records can arrive months late and must not be dropped."""
