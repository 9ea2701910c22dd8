"""Batch jobs. Each reads tables from a store, applies operators and publishes all of its results together."""
