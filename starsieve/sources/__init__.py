"""Readers and writers for tables, raw downloads, documents and saved models."""
