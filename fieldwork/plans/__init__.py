"""Named analytics jobs, one module per subject table.

Every job is a function ``job(spark, root, ...) -> DataFrame`` that reads the
tables it needs from ``root`` (a folder of ``<table>.parquet`` files) and
returns a lazy DataFrame; nothing is collected unless the job has to fit a
model-sized object on the driver.  Modules also hold reference SQL (DuckDB
dialect, tables registered as views under their own names) for the jobs whose
result SQL can state exactly; the tests compare the two.
"""
