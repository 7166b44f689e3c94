"""Data sources and sinks: tables, file formats, price services and language models."""
