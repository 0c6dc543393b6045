"""carelens: quality scorecards on Spark.

The package turns raw, messy hospital-quality extracts into typed tables,
puts measures with different units on a common scale, combines them into
composite scores with penalties, ranks providers and regions, profiles the
measures and relates the results to patient surveys.

Layout:

- ``functions``: column expressions (parsing, exact rounding, statistics).
- ``operators``: reusable ``DataFrame -> DataFrame`` transformations that
  know nothing about hospitals (bounds, scaling, ranking, merging, sketches).
- ``sources``: reading raw extracts, CSV landing, catalog tables, sinks.
- ``plans``: the hospital preset: curation, the scorecard and the reports,
  plus job functions that take a folder of extracts.
- ``streaming``: Structured Streaming versions of curation, bounds,
  upserts and monitoring.
"""

__version__ = "0.1.0"
