"""Yearly actor snapshots built from film credits, their SCD Type 2 history, and reports on both."""
