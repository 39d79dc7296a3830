"""PySpark jobs that load a marketplace's dimensional warehouse and customer marts."""

__version__ = "0.1.0"
