"""Declared schemas, table readers, file sinks and output folders."""
