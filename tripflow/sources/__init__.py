"""Readers, the paged feed, CSV parsing and table storage."""
