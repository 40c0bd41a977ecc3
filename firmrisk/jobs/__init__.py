"""Batch jobs that combine operators and publish their results to an output directory."""
