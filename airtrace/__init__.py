"""Spark jobs that turn raw aircraft positions into layered tables, reports and models."""

__version__ = "0.1.0"
