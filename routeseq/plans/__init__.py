"""Queries over a data folder, and the stored jobs that chain the operators."""
