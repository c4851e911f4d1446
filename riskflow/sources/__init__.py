"""Readers for the source tables and the raw CSV landing zone."""
