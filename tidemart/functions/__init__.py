"""Column-level helpers: times, typed values, keys and text normalisation."""
