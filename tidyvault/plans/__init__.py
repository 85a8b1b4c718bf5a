"""Jobs and reports, organized into one package per domain.

In each package, ``queries`` runs them against a directory of Parquet tables: every public function
there takes ``(spark, data_dir)`` and returns a DataFrame. Any writes go to scratch space and never
modify ``data_dir``. The adjacent ``sql`` directory holds the equivalent queries in plain SQL.
"""
