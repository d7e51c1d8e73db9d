"""Column expressions: text, time, URL, JSON and Avro."""
