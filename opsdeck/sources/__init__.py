"""Readers and writers: replicated tables, JSON export files, page envelopes, CSV."""
