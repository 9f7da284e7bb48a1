"""Detection of licence names and notices in text."""
