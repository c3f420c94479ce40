"""An incremental warehouse for end-of-day market bars, built on PySpark."""

__version__ = "0.1.0"
