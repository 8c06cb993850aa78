"""Readers for transaction tables, the raw message feed and their streaming forms."""
