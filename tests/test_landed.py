"""Re-sent files, on made-up files."""

import datetime as dt

from pyspark.sql import functions as F

from landfall.operators.resends import file_resends
from tests.conftest import landing_files, rows


def _day(n):
    return dt.datetime(2020, 1, n, tzinfo=dt.timezone.utc)


def test_files_that_repeat_an_earlier_one(spark):
    lines = landing_files(spark, {
        "whole": (["head", "a", "b", "c", ""], _day(2)),
        "part": (["b", "b", "head"], _day(3)),
        "again": (["c", "b", "a", "head", ""], _day(4)),
        "part again": (["head", "b"], _day(5)),
        "other": (["head", "d"], _day(1)),
        # All its lines came before, but in two files.
        "spread": (["a", "d"], _day(6)),
        # Came before the file that holds its lines.
        "early": (["c"], _day(1)),
        "late": (["c"], _day(7)),
        "x": (["e"], _day(8)),
        "w": (["e"], _day(8)),
    }).withColumn("table_name", F.lit("one"))
    elsewhere = landing_files(spark, {"whole": (["a"], _day(9))}).withColumn("table_name", F.lit("two"))
    got = {(r[0], r[1]): (r[3], r[4]) for r in rows(file_resends(lines.unionByName(elsewhere)))}
    assert got == {
        ("one", "whole"): (5, None), ("one", "part"): (3, "whole"), ("one", "again"): (5, "whole"),
        ("one", "part again"): (2, "whole"), ("one", "other"): (2, None), ("one", "spread"): (2, None),
        ("one", "early"): (1, None), ("one", "late"): (1, "early"), ("one", "w"): (1, None), ("one", "x"): (1, "w"),
        ("two", "whole"): (1, None),
    }
    assert rows(file_resends(lines.where("false"))) == []
