"""Data I/O: table schemas, provider downloads, CSV files and shared storage."""
