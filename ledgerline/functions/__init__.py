"""Column-to-Column functions. All are native Spark expressions except `nfc`."""
