"""I/O for forum tables, raw files, scratch storage and versioned tables."""
