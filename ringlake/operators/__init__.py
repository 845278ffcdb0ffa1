"""DataFrame operators that return exact results and preserve parallelism under key skew."""
