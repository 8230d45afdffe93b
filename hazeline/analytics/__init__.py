"""Analytical queries on the warehouse. Each takes a `Star`, optionally filtered, and returns a DataFrame."""
