"""Column expressions: byte decoding, JSON payload reading, validation and rendering."""
