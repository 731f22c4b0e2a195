"""Batch jobs for ingestion, modelling, quality gating and publishing, and the refresh that runs them in order."""
