"""Jobs and analyses for the store chain, with one package per business domain.

Each package has three layers:

* transforms, which take and return DataFrames;
* jobs, which take streams and a `Workspace` and write tables incrementally on each pass;
* named queries, which take `(spark, data_dir)`, run a transform or job over the archived tables in
  `data_dir` and return its result.

Where present, `sql/<name>.sql` is a query's reference implementation in plain DuckDB SQL. The
tests compare the two results.
"""
