"""Structured Streaming maintenance of the clean event table and the study's aggregates."""
