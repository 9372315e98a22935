"""Completeness audit of API fetches against their requested hours.

The hours of a fetch are encoded as bitmasks, one long per 64-hour block. This reduces a fetch to a row
or two before the first shuffle, and its request is parsed once rather than once per hour.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.functions.columns import floor_div, evaluate_once
from tremorsight.functions.documents import parse_document
from tremorsight.functions.hours import hour_of, hour_to_timestamp, parse_hour
from tremorsight.registry import job
from tremorsight.sources.api import REQUEST_SCHEMA
from tremorsight.sources.tables import read_table

_FETCH_KEY = ("project", "article", "access", "agent", "ingest_time")
_BLOCK_HOURS = 64


def _shift_left(value: int, n_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("long"), n_bits.cast("int"))


def _bitmask_from_hour(hour: Column) -> Column:
    """Return a bitmask of the hours in a row's ``block`` that are at or after ``hour``."""
    position = hour - F.col("block") * _BLOCK_HOURS
    return F.when(
        position < _BLOCK_HOURS, _shift_left(-1, F.greatest(position, F.lit(0)))
    ).otherwise(0)


def _merge_bitmasks(masks: DataFrame, *keys: Column | str) -> DataFrame:
    return masks.groupBy(*_FETCH_KEY, *keys, "block").agg(
        F.sum("n_rows").alias("n_rows"),
        F.bit_or("returned").alias("returned"),
        F.bit_or("with_views").alias("with_views"),
    )


@job
def api_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each API fetch returned all of its requested hours.

    The raw ``response_complete`` flag is always true, so only this audit detects incomplete responses.
    ``n_extra_rows`` counts duplicates and out-of-range hours. Unparseable requests are excluded.
    """
    hour = hour_of("hour_ts")
    start = F.col("start")
    end = F.col("end")
    hour_bit = _shift_left(1, F.pmod(hour, F.lit(_BLOCK_HOURS)))
    pageviews = read_table(spark, data_dir, "api_pageviews").withColumns(
        {
            "block": floor_div(hour, _BLOCK_HOURS),
            "n_rows": F.lit(1),
            "returned": hour_bit,
            "with_views": F.when(F.col("views").isNotNull(), hour_bit).otherwise(0),
        }
    )
    # The same range can be serialized in several ways, so merge the masks again after parsing.
    request = evaluate_once(parse_document("request_params", REQUEST_SCHEMA))
    parsed = _merge_bitmasks(pageviews, "request_params").withColumn("request", request)
    masks = _merge_bitmasks(
        parsed,
        parse_hour("request.start").alias("start"),
        parse_hour("request.end").alias("end"),
    )

    requested_mask = _bitmask_from_hour(start).bitwiseAND(
        F.bitwise_not(_bitmask_from_hour(end + 1))
    )
    hours_requested = F.greatest(end - start + 1, F.lit(0))
    return (
        masks.dropna(subset=["start", "end"])
        .groupBy(*_FETCH_KEY, start, end)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.bit_count(requested_mask.bitwiseAND(F.col("returned")))).alias(
                "hours_returned"
            ),
            F.sum(F.bit_count(requested_mask.bitwiseAND(F.col("with_views")))).alias(
                "hours_with_views"
            ),
        )
        .select(
            *_FETCH_KEY,
            hour_to_timestamp(start).alias("start_ts"),
            hour_to_timestamp(end).alias("end_ts"),
            hours_requested.alias("hours_requested"),
            "hours_returned",
            "hours_with_views",
            (F.col("n_rows") - F.col("hours_returned")).alias("n_extra_rows"),
            (F.col("hours_with_views") == hours_requested).alias("is_complete"),
        )
    )
