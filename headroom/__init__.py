"""Load, clean, enrich and analyse electricity reserve-market prices with PySpark."""

__version__ = "0.1.0"
