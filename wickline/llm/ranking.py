"""Select the top N rows per group without sorting an entire group in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.joins import get_shuffle_partitions

# Maximum number of buckets whose top rows are merged by a single task.
_FAN_IN = 256


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column], id_col: str, n: int
) -> DataFrame:
    """Return the top `n` rows of each group by `order`, with a 1-based `rank`.

    Ties are broken by `id_col`, which must be unique within a group. Each group is salted into one bucket per shuffle
    partition. Each bucket keeps its top `n` rows, and the buckets are merged by tree reduction.
    """

    def select_top_n(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*by, *salt_cols).orderBy(*order, id_col)
        )
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= n)

    n_buckets = get_shuffle_partitions(rows.sparkSession)
    while n_buckets > 1:
        rows = select_top_n(rows, F.pmod(F.xxhash64(id_col), F.lit(n_buckets)))
        n_buckets = math.ceil(n_buckets / _FAN_IN)
    return select_top_n(rows)
