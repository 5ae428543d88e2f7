"""Distributor inventory jobs: stock valuation and sales fulfilment."""
