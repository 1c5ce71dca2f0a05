"""Regional official statistics on Spark.

Landed statistical cubes, area-code lists, code-change sheets, table listings
and boundary polygons are turned into published, labelled tables and checked
by data-quality queries.  Every operator is a plain function from DataFrames
to a DataFrame, so jobs compose with ``DataFrame.transform`` and Catalyst
plans the whole chain at once.

Subpackages:

* ``sources``   -- readers for landed tables and payloads, with declared schemas
* ``functions`` -- column expressions (labels, numbers, years, cell codes, WKT)
* ``operators`` -- DataFrame operators (merges, staging, lookups, joins, checks)
* ``plans``     -- the named jobs, each a function of ``(spark, root)``
* ``streaming`` -- the incremental refresh as a Structured Streaming query
"""

__version__ = "0.1.0"
