"""Column expressions: JSON parsing, safe type conversion and text normalisation."""
