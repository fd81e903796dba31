"""Typed readers for the marketplace tables, writers and the stage store."""
