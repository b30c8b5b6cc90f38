"""projectlens: project-delivery analytics on Apache Spark.

Customers file requirements, projects fulfil them, tasks are done by employees
who sit in departments of companies. This package offers the reports, derived
columns (age, progress), integrity checks, change-feed processing and
streaming views over those seven tables as plain DataFrame functions.
"""

from projectlens.functions.expressions import ALL
from projectlens.model import Tables

__all__ = ["ALL", "Tables"]
