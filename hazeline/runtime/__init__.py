"""Job runtime utilities: shared storage, intermediate tables, size estimation and concurrent actions."""
