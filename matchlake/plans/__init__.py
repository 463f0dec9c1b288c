"""Jobs and reports, grouped by pipeline stage.

Each module defines transformations over DataFrames or stored tables, plus a `(spark, data_dir)` query entry
point that runs them on a directory of input tables. A `.sql` file named after each query contains the
equivalent DuckDB SQL; the tests check that both return the same result.
"""
