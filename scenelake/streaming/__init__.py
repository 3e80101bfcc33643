"""Structured Streaming jobs that process all available input, commit it exactly once and stop."""
