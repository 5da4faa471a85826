"""Spark jobs for hourly electricity markets: cleaning, risk metrics and price forecasts."""

__version__ = "0.1.0"
