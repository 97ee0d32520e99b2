"""General-purpose DataFrame operators shared by the layers, analyses and models."""
