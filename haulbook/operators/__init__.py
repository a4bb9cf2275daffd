"""Reusable relational building blocks expressed with DataFrame operations."""
