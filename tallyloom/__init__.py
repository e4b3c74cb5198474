"""Tallyloom builds compact historical tables from raw facts and events with PySpark.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations and
``sources`` all file I/O. ``plans`` composes them into batch jobs and reports, and ``streaming``
updates the same tables incrementally from streams.
"""

__version__ = "0.2.0"
