"""Readers: named tables, message topics, change feeds and landed files."""
