"""Structured Streaming jobs: raw feeds into the fact, running reports,
device day counts, landed-file conversion and watermarked hourly counts."""
