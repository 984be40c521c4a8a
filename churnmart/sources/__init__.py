"""Schemas and readers for the five entities, and the warehouse table store."""
