"""DataFrame operators. They take column names as arguments and expect missing values to be null, not NaN."""
