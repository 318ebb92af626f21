"""Sources: text and table scans, landing-folder streams, message-topic
records, literal values and seeded stand-in readings."""
