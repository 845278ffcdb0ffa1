"""Reports on traffic, capacity, mobility, subscribers, billing and data quality."""
