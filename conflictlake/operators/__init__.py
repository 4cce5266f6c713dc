"""DataFrame-in, DataFrame-out operators over event tables."""
