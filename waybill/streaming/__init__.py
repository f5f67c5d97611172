"""Incremental jobs on Structured Streaming with durable progress and exactly-once outputs."""
