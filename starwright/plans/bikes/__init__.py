"""Bike-share pipelines: trip loads, backfills and derived tables."""
