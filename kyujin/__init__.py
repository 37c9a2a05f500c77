"""kyujin: Spark jobs that turn Japanese IT job adverts from many sites into labour-market data.

The package is a set of plain ``DataFrame -> DataFrame`` functions:

* ``functions``  column expressions (text normalisation, salary, dates, tiers, hashed draws)
* ``sources``    readers and writers (raw zone, CSV labels, golden set, site feeds, versioned tables)
* ``operators``  table-level jobs (current copies, standardisation, entity resolution, marts, audits,
                 labelled test-data generation)
* ``plans``      end-to-end jobs over a folder of tables, one function per report
* ``streaming``  Structured Streaming versions of the ingest jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
