"""Wiring of the operators into the study's pipelines and named jobs."""
