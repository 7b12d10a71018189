"""Explicit schemas, provider payload formats and the tables that jobs read and write."""
