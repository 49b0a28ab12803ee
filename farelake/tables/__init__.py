"""Catalog work: external tables, views, stored layouts and table metadata."""
