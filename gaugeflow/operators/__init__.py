"""DataFrame transformations that process all basins at once."""
