"""DataFrame -> DataFrame domain operators."""
