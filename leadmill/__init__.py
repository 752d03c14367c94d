"""Sales analytics for clinic CRM accounts, built as Spark jobs."""

__version__ = "0.1.0"
