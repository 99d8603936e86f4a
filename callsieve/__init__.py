"""Detect SIM-box fraud in call detail records with Apache Spark."""

__version__ = "0.1.0"
