"""DataFrame operators: statistics, encoders, splits, metrics and supporting joins."""
