"""Distributor sales reports and extracts."""
