"""Data quality profiles and checks that report feed issues and the effects of cleaning."""
