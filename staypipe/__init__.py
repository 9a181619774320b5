"""Hotel-booking warehouse jobs and analytics on PySpark."""

__version__ = "0.1.0"
