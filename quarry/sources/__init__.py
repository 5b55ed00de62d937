"""Scans and sinks: the only code that touches storage paths."""
