"""areaflow: Spark jobs for district-to-district migration and apartment-sales analytics.

The package loads raw answers of two statistics services (XML) and wide CSV reports
into typed tables, and computes movement and sales analyses over them as lazy
DataFrame plans. Sub-packages:

* ``functions``  column expressions (text cleaning, strict numbers, months)
* ``sources``    table reading, XML answer parsing, CSV report lines, HTTP fetch, JDBC
* ``operators``  reusable DataFrame -> DataFrame building blocks
* ``plans``      the named analyses and load jobs
* ``streaming``  incremental loads over answers as they land
* ``jobs``       one entry per named query, taking (spark, tables_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
