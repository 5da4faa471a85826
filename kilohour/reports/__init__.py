"""Tables for the market dashboard."""
