"""Preparation of text corpora for language models: tokenizing, filtering, de-duplication and
mixing of large document tables.  Nothing else in the library depends on this package."""
