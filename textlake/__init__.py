"""textlake: text-stream analytics as composable Spark DataFrame operators.

Posts and news articles arrive as broker messages (``topic``, ``partition``,
``offset``, ``timestamp``, ``value``).  The package parses them into a Parquet
lake, counts hashtags, links and clients, builds deduplicated and weakly
labelled datasets, and trains and applies text models, all on Spark SQL,
Structured Streaming and Spark ML.

Sub-packages:

* ``functions``  - ``Column -> Column`` helpers (text cleaning, dates, URLs).
* ``sources``    - batch and stream readers for the message tables and dumps.
* ``sinks``      - idempotent Parquet, JSON Lines, topic and JDBC writers.
* ``operators``  - ``DataFrame -> DataFrame`` operators, chained with ``transform``.
* ``models``     - Spark ML training, scoring and run records.
* ``streaming``  - checkpointed streaming jobs built from the same operators.
* ``plans``      - named end-to-end jobs of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
