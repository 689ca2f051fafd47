"""Typed readers for landed files and stored tables, and the sinks."""
