"""Whole jobs: rebuild, refresh, daily run, backfill, replay and reports."""
