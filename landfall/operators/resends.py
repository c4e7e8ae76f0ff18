"""Find landed files that only repeat an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.joins import join_small_side
from landfall.session import cut_lineage

FILE = ("table_name", "source")


def file_resends(lines: DataFrame) -> DataFrame:
    """Each file in ``lines`` (landing columns and ``table_name``) with its landing time,
    its lines and ``resend_of``: the earliest file of the same table that came before it
    and holds every line text in it, null if there is none. Order, numbers and repeats of
    lines don't matter; of files that came together the one with the smaller path is earlier.

    Lines are compared by their SHA-256. Files with the same set of lines are searched
    once, as the earliest of them. It is looked up in the files that hold its rarest
    line: only those can hold all the others. So a header that every file has, or a
    file that was sent a thousand times, brings no more pairs to check.
    """
    files = lines.groupBy(*FILE).agg(F.max("received_at").alias("received_at"), F.count(F.lit(1)).alias("n_lines"))
    held = cut_lineage(lines.select(*FILE, F.unhex(F.sha2("line", 256)).alias("_line")).distinct(), "file_lines")
    # The same lines give the same sums of their hashes, in any order.
    sets = held.groupBy(*FILE).agg(F.count(F.lit(1)).alias("_size"), F.bit_xor(F.xxhash64("_line")).alias("_a"),
                                   F.bit_xor(F.xxhash64("_line", F.lit(1))).alias("_b"))
    same = Window.partitionBy("table_name", "_size", "_a", "_b").orderBy("received_at", "source")
    files = cut_lineage(files.join(sets, [*FILE])
                        .withColumn("_first", F.first("source").over(same)).drop("_a", "_b"), "files_by_content")

    firsts = files.where("source = _first").select(*FILE, "received_at", "_size")
    own = join_small_side(held, firsts, [*FILE], name="first_files")
    spread = own.groupBy("table_name", "_line").agg(F.count(F.lit(1)).alias("_files"))
    rarest = (own.join(spread, ["table_name", "_line"]).groupBy(*FILE, "received_at", "_size")
              .agg(F.min_by("_line", "_files").alias("_line")))
    larger = own.select("table_name", "_line", F.col("source").alias("_holder"), F.col("received_at").alias("_at"),
                        F.col("_size").alias("_holder_size"))
    earlier = (F.struct("_at", "_holder") < F.struct("received_at", "source")) & (F.col("_holder_size") > F.col("_size"))
    pairs = cut_lineage(rarest.join(larger, ["table_name", "_line"]).where(earlier)
                        .select(*FILE, "_size", "_holder", "_at"), "resend_candidates")
    shared = (join_small_side(held, pairs, [*FILE], name="resend_pairs")
              .join(held.select("table_name", F.col("source").alias("_holder"), "_line"), ["table_name", "_holder", "_line"])
              .groupBy(*FILE, "_size", "_holder", "_at").agg(F.count(F.lit(1)).alias("_shared"))
              .where("_shared = _size"))
    holders = (shared.groupBy("table_name", F.col("source").alias("_first"))
               .agg(F.min(F.struct("_at", "_holder"))["_holder"].alias("_holder")))
    original = F.coalesce("_holder", "_first")
    return (join_small_side(files, holders, ["table_name", "_first"], "left", name="resend_holders")
            .select(*FILE, "received_at", "n_lines", F.when(original != F.col("source"), original).alias("resend_of")))
