"""Ingestion of raw text feeds from upstream systems: invoice requests, scheduler logs and schema change events."""
