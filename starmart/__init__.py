"""starmart: a PySpark library for dimensional modelling of police records and air quality.

It turns raw feeds (crime records, fixed-width outcome lines, wide air-quality readings and two
seed tables) into shared dimension tables with repeatable dense surrogate keys, detail and
aggregate fact tables, monthly norm-exceedance flags, and star-join reports.

Subpackages:

* ``starmart.functions`` - column expressions (month cleaning, fixed-width text, flags).
* ``starmart.operators`` - reusable DataFrame operators (projection, joins, keys, grouping).
* ``starmart.sources``   - reading raw feeds and reading/writing warehouse tables.
* ``starmart.plans``     - the table loads, reports, audits and analyses built from them.
* ``starmart.streaming`` - Structured Streaming versions of the incremental loads.
"""

__version__ = "0.1.0"
