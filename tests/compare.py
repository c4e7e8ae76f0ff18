"""Comparison of a Spark result with a DuckDB result of the same SQL statement."""

import math

import duckdb

TABLES = ["trade_lines", "fire_lines", "text_lines", "fasta_lines", "symbol_count_lines"]


def duckdb_over(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{tables_dir}/{table}.parquet'")
    return con


def _plain(value):
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        value = value.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return [(v is None, isinstance(v, float) and math.isnan(v), v if v is not None else 0) for v in row]


def same_rows(spark_df, con, sql, rel=1e-9):
    """``None`` when the rows are equal as multisets (doubles to ``rel``), else a message."""
    got = [[_plain(v) for v in r] for r in spark_df.collect()]
    relation = con.sql(sql)
    expected = [[_plain(v) for v in r] for r in relation.fetchall()]
    if list(spark_df.columns) != list(relation.columns):
        return f"columns {spark_df.columns} != {relation.columns}"
    if len(got) != len(expected):
        return f"{len(got)} rows != {len(expected)}"
    for a, b in zip(sorted(got, key=_key), sorted(expected, key=_key)):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{a} != {b}"
                elif not (math.isclose(x, y, rel_tol=rel, abs_tol=1e-12) or (math.isnan(x) and math.isnan(y))):
                    return f"{a} != {b}"
            elif x != y:
                return f"{a} != {b}"
    return None
