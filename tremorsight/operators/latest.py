"""Latest-record and top-k selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorsight.functions.columns import column, alias_columns
from tremorsight.operators.grouping import reduce_by_key


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate by key, keeping the ``order`` and ``values`` columns of the row that sorts highest by ``order``.

    Nulls sort lowest, and null keys form their own group. Named ``aggregates`` over all rows of the key are
    computed in the same pass. Each map task emits one row per hot key, so a key with millions of duplicates
    adds no more shuffle cost than any other; the remaining keys are aggregated in partitions of bounded size.
    Spark uses a sort-based aggregation here, which is fastest if the first key is numeric, such as the hour.
    """
    fields = list(dict.fromkeys([*order, *values]))
    latest_record = F.max(F.struct(*fields)).alias("_winner")
    latest_df = reduce_by_key(
        df,
        keys,
        lambda subset: subset.groupBy(*keys).agg(
            latest_record, *alias_columns(aggregates)
        ),
    )
    return latest_df.select(*keys, "_winner.*", *aggregates)


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, with a 1-based ``rank_no``.

    For ``k`` up to 1,000, Spark applies the limit in every map task before the shuffle, so a hot
    key's rows are never all shuffled to one partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def earliest_peak_hour(views: Column | str, hour: Column | str = "hour") -> Column:
    """Return an aggregate expression for the earliest hour with the maximum non-null ``views``."""
    views = column(views)
    return F.max_by(hour, F.when(views.isNotNull(), F.struct(views, F.negative(hour))))
