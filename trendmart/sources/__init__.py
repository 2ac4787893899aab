"""Readers of landed tables, the snapshot table, feed files and category documents."""
