"""Analytics pipelines, with one package per domain.

Every package has the same layout:

* ``reports`` contains batch transformations over historical data;
* ``jobs`` builds the streaming jobs;
* ``queries`` runs reports and jobs on a directory of tables, as ``query(spark, data_dir)``;
* ``sql`` contains reference implementations in DuckDB SQL, which the tests compare the queries against.
"""
