"""A PySpark retail warehouse that builds audited tables from raw orders, sales and purchases."""

__version__ = "0.1.0"
