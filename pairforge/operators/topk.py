"""Per-group top-k without sending a whole group to one task.

Stage one ranks rows inside (group, salt) cells, where the salt is a hash of
a unique row key, and keeps the best k of each cell; stage two ranks the at
most k * salts survivors of each group.  The global top-k of a group is
always among the survivors, so the result is exact, and a group holding a
large share of all rows is spread over ``salts`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols, order_cols, k: int, key: str,
                    rank_col: str = "rank", salts: int = 64) -> DataFrame:
    groups = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(key)), F.lit(salts)))
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order_cols)
    survivors = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(*groups).orderBy(*order_cols)
    return survivors.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)
