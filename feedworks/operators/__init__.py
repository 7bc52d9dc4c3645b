"""Relational building blocks composed from Spark's built-in operators."""
