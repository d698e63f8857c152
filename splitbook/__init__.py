"""Sales credit, commission and payroll analytics for a recruiting agency, on Apache Spark."""

__version__ = "0.1.0"
