"""Sinks: labelled text folders, message-topic records, key/value hash
upserts and fan-out of one input to several outputs."""
