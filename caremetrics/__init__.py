"""caremetrics: clinical quality measures, marts and data-quality checks as Spark jobs.

The package turns raw clinical, claims and roster extracts into staged views, a patient
dimension and an encounter fact, scores quality measures for a measurement date, builds
summary and per-subject reports, and checks data quality over whole tables.  Every
transform is a function from DataFrames to DataFrames, only counts and other small results
reach the Spark driver, and the measurement date is always an explicit argument.
"""

from datetime import date

DEFAULT_AS_OF = date(2025, 12, 31)

__all__ = ["DEFAULT_AS_OF"]
