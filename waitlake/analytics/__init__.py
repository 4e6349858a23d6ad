"""Statistics and models over cleaned readings."""
