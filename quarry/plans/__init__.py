"""Whole queries.  Every public function ``name(spark, tables_dir)`` reads the
Parquet tables of ``tables_dir`` and returns a lazy DataFrame; the ``*_SQL``
constants beside them state the same result in plain SQL over views named
after the tables, for testing against an independent engine."""
