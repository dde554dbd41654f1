"""Pipelines that orchestrate jobs or layers: bootstrap, refresh, nightly runs and backfills."""
