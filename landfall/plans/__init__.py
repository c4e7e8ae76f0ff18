"""End-to-end jobs over a folder of landing tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet
landing table per kind of file (``trade_lines.parquet``, ``fire_lines.parquet``,
``text_lines.parquet``, ``fasta_lines.parquet``, ``symbol_count_lines.parquet``).
Jobs return DataFrames. Some first write a small intermediate table under the
shared checkpoint folder (a join side whose size is measured, the distinct
rows a model is fitted on), and those whose purpose is output write it.

Beside many jobs sits a ``*_SQL`` constant: the same result stated in plain
SQL over the landing tables (DuckDB dialect), used by the tests as an
independent check of the Spark plan.
"""
