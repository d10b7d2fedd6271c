"""Readers and writers for the landing zone, its archives and the warehouse tables."""
