"""Warehouse health monitoring: ingestion alerts, raw data profiling and reconciliation checks."""
