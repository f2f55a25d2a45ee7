"""Readers for tag files, archives, metadata tables and rule sets."""
