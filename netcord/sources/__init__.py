"""Readers, writers and storage for tables and feeds."""
