"""pagewright: turn stored web pages into typed, queryable price data on Spark.

The library reads tables of stored pages (quote tables, search-result pages and
apartment-offer pages), extracts their content with one Arrow-batched parsing
stage, and does everything else with DataFrame operators: typed parsing of
locale-formatted numbers and dates, trailing calendar-month means, offer
records with inferred street addresses, and an append-only offer price history
that is merged batch by batch.

Subpackages:

* ``functions``  -- Column-to-Column expressions (numbers, dates, text, location).
* ``sources``    -- table readers, the current-page scan and the sinks.
* ``operators``  -- DataFrame-to-DataFrame operators (extraction, windows, joins).
* ``plans``      -- end-to-end jobs built from the operators.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
* ``jobs``       -- one function per named job, taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
