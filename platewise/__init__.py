"""Spark jobs that turn restaurant menus and diners' reactions into tables, reports and models."""

__version__ = "0.1.0"
