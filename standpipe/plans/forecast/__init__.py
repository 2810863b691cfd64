"""Forecast series analyses and scenario-to-baseline comparisons."""
