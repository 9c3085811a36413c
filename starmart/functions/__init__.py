"""Column expressions: code cleansing, GCS scoring, CSV field typing and time arithmetic."""
