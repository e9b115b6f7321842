"""tessera: Spark DataFrame operators and jobs for property-listing analytics and
movie-rating recommendation.

The package is organised by layer:

* ``tessera.sources``   - table schemas, readers and durable table storage
* ``tessera.functions`` - reusable column expressions (parsing, validation, safe math)
* ``tessera.operators`` - DataFrame -> DataFrame building blocks (cleaning, profiling,
  features, encoders, joins, sequences, reshaping, recommendation)
* ``tessera.plans``     - end-to-end jobs taking ``(spark, data_dir)``
* ``tessera.streaming`` - Structured Streaming ingest and upsert jobs
"""

__version__ = "0.1.0"
