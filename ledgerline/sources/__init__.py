"""Scans of feeds and tables, the versioned warehouse store, and sinks."""
