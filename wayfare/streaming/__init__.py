"""Structured Streaming: the destination report kept current as objects arrive."""
