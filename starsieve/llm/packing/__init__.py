"""Tokenising documents and packing them into training sequences."""
