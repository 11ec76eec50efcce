"""Readers and writers for raw inputs, warehouse tables, reports, databases and web services."""
