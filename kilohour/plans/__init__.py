"""Restartable multi-stage pipelines that keep stored tables up to date."""
