"""Column expressions: strict JSON, event time, text and media paths."""
