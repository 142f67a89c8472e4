"""Readers and writers for landing CSV files and warehouse tables."""
