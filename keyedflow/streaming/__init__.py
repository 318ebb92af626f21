"""Streaming forms: keyed state across micro-batches, rolling aggregates on
streams, and running streams to completion into tables."""
