"""Streaming upkeep of current-state tables from the daily connected feeds."""
