"""Composite jobs, and one function per named query taking ``(spark, folder)``."""
