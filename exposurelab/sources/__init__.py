"""Typed readers and writers for the study's raw tables and hand-off files."""
