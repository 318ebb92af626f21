"""Operators for preparing large text corpora: mixing, de-duplication, scoring,
counting, formatting, language labels, decontamination and sharding."""
