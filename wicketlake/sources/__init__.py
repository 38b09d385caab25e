"""Readers for the raw tables and for downloaded ZIP, JSON and CSV files."""
