"""Spark pipeline that turns wide school report card workbooks into clean facts, marts and regional analyses."""

__version__ = "0.1.0"
