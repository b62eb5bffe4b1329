"""Schemas, readers for the feeds, CSV line parsing and table sinks."""
