"""DataFrame transformations that persist only temporary data."""
