"""Analytical queries on the warehouse and exports for external consumers."""
