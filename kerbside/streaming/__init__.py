"""Structured Streaming jobs: resumable pipelines over topics and feed files."""
