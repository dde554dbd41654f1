"""Batch jobs that update base tables for one run date and export the changed rows."""
