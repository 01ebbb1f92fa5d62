"""Readers and writers: landed tables, the landing area, lookups, reports."""
