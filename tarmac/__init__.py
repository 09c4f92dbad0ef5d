"""tarmac: flight punctuality analytics as Spark DataFrame jobs.

The package is organised by layer:

* ``functions``  - column expressions (clock parsing, outcome rules, exact rounding, text flags)
* ``sources``    - declared schemas, table reads and writes, mart storage, document export
* ``operators``  - DataFrame -> DataFrame building blocks (quality checks, code recovery,
  cleaning, enrichment, marts, rankings, rotation, weather, features, models, clustering)
* ``plans``      - end-to-end jobs that read the raw tables of a data folder and return a result
* ``streaming``  - Structured Streaming monitors over replayed flight events
"""

__version__ = "0.1.0"
