"""Entry points for all jobs and reports: each `function(spark, data_dir)` returns a DataFrame.

`data_dir` contains the tables `raw_<entity>.parquet` and `stg_<entity>.parquet`; reports and models
also accept a warehouse directory. Functions that depend on dates or rules take `settings`.
Those that write tables take an `output` directory, which defaults to a new directory under
`spark.checkpoint.dir`. Input tables are never modified.

The `sql` directory contains reference SQL for most of these functions; see `specification`.
"""
