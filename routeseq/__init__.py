"""routeseq: wide production-line exports to event logs and fixed-length sequences, on Spark.

Subpackages:

* ``functions`` -- column expressions (ticks, tokens, sequence arrays, name grammar)
* ``operators`` -- DataFrame-to-DataFrame operators (wide, events, sequences,
  quality, analytics, classifier)
* ``sources`` -- readers and writers (Parquet tables, CSV exports, the lake)
* ``plans`` -- queries over a data folder and the stored jobs
* ``streaming`` -- the same work on row batches as they arrive
"""

__version__ = "0.1.0"
