"""Event-time analytics over restaurant order and payment streams, on PySpark."""

__version__ = "0.1.0"
