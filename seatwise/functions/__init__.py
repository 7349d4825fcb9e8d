"""Column expressions: composite-key decoding, validation and NULL tests."""
