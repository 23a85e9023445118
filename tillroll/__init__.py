"""An e-commerce data warehouse with bronze, silver and gold layers, built and maintained with PySpark."""

__version__ = "0.1.0"
