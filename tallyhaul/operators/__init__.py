"""DataFrame transformations, parameterized by dates and thresholds."""
