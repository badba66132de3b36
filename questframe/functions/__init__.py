"""Column expressions for numbers, text, time and probability distributions."""
