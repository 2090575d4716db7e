"""Declared schemas, strict table readers and request-log parsers."""
