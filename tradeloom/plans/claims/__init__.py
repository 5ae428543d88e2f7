"""Audit and settlement jobs for distributor expense claims."""
