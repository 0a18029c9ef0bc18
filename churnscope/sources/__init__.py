"""Extract schemas, readers and writers."""
