"""Structured Streaming jobs for scoring, monitoring and online learning."""
