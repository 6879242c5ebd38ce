"""Data I/O: declared schemas, file formats, scratch storage and versioned tables."""
