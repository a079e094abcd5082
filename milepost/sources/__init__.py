"""Readers and decoders for all input data sources."""
