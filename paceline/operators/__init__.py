"""DataFrame transformations that load and clean training data and compute its metrics."""
