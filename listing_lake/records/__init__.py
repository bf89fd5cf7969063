"""Parsing, validation and deduplication rules for stored pages, documents and rows.

All jobs share these rules so that they use the same definition of a listing.
"""
