"""Descriptive reports on stored prices: trends, spikes, ownership and distributions."""
