"""Column expressions for text, numbers, labels and hashes, using only built-in Spark functions."""
