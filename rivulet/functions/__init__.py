"""Column expressions: JSON codecs, tokenising, text rendering, CDC envelopes."""
