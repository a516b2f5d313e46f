"""Size thresholds for choosing a physical plan. They never affect results."""

from pyspark.sql import SparkSession

MAX_GROUP_ROWS_KEY = "spark.outlay.maxGroupRows"
MAX_BROADCAST_BYTES_KEY = "spark.outlay.maxBroadcastBytes"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key in a single task. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "500000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold, which applies to a table's measured, uncompressed size."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(64 * 2**20)))


def get_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, increased if needed to meet the per-task row limit."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, -(-row_count // get_max_group_rows(spark)))
