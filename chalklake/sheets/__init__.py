"""Reshape any number of decoded sheets with differing schemas in a single query plan."""
