"""Data-quality reports on feeds, raw lines, the resource lookup and price sheets."""
