"""Readers for the feed, the export files, the store table and warehouse tables."""
