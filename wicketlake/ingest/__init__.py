"""Ingest downloaded files into raw tables: publish, validate, load and audit."""
