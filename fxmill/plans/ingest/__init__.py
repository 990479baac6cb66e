"""Ingestion from the quote service into the raw table: extract, land, load, and the daily run."""
