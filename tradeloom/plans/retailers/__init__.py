"""Retailer master data: maintenance, cleansing, change auditing and search."""
