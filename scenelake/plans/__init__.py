"""Batch jobs that chain sources, operators and sinks and publish their results."""
