"""Reading and writing the lake's tables."""
