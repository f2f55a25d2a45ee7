"""Stored result tables."""
