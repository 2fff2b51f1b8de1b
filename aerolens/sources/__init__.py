"""Readers for the input tables, streams, the catalog CSV and provider lookups."""
