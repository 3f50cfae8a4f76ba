"""Readers for the comment feed, stored tables and topic dictionaries."""

from chatterlens.sources.tables import read_table, Resources, load_resources

__all__ = ["read_table", "Resources", "load_resources"]
