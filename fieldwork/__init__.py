"""fieldwork: tabular modelling, forecasting and model audits as Spark jobs.

Every operator takes and returns ``pyspark.sql.DataFrame`` objects (or fits a
model from one).  Work stays on the executors; the driver only sees
model-sized state such as coefficients, thresholds or tree node tables.

Sub-packages:

* ``sources``   -- table loading with declared schemas, CSV dialects, ingest and upsert jobs
* ``functions`` -- column-expression helpers: portable hashing, calendar terms, text tokens, metrics
* ``operators`` -- reusable operators: profiling, splits, encoders, windows, grouped least squares,
                   neighbours, trees, explanations, the data-parallel network trainer, image kernels
* ``plans``     -- the named analytics jobs built from the operators, one module per subject table
* ``streaming`` -- Structured Streaming jobs with checkpointed progress
"""

__version__ = "0.1.0"
