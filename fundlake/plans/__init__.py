"""Composed jobs over a folder of landed tables."""
