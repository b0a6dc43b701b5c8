"""Data mining for reviews, visits and ratings with PySpark."""

__version__ = "0.1.0"
