"""Spark jobs and reports for a mobile operator's recharge, payment and order feeds."""

__version__ = "0.1.0"
