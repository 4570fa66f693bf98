"""newsmill: text and sentiment analytics for headline streams and comment exports on Spark.

The package is organised as

* ``functions``  - Column expressions (text cleaning, CSV field splitting, lexicon scoring, time parsing)
* ``sources``    - explicit schemas, table / topic / file readers and sinks
* ``operators``  - DataFrame -> DataFrame transformations, batch and stream friendly
* ``streaming``  - Structured Streaming jobs with checkpoints and idempotent sinks
* ``plans``      - the named analytics queries over a folder of tables
* ``jobs``       - command-line entry points for ``spark-submit``
"""

__version__ = "0.1.0"
