"""Every job and report, exposed as a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` is a warehouse, or a plain folder with one `<table>.parquet` per input table. It is
never modified: jobs that write run on a branch of it in scratch space, with a fixed run time, and
return the rows they wrote there.

The `<NAME>_SQL` constant next to a query is its reference implementation in DuckDB SQL, written
for clarity rather than scale. The tests compare the two results.
"""
