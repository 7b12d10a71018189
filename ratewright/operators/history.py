"""Point-in-time history: observation versions and the rate in effect at request time."""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from ratewright.functions.pairs import build_pair
from ratewright.functions.rules import is_ohlc_bar
from ratewright.model import CONTENT_COLUMNS, KEY_COLUMNS, RECORD_COLUMNS
from ratewright.operators.as_of import greatest_as_of
from ratewright.operators.relational import get_matching_rates
from ratewright.operators.sequences import OrderedGroups, min_of, sum_of
from ratewright.operators.validation import is_not_future_dated
from ratewright.sources.folders import materialize


def build_correction_history(arrivals: DataFrame, rates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each key from deduplicated, valid arrivals.

    The stored row comes first. A new version starts whenever the content differs from the previous
    entry, so a correction and its reversal produce three versions.
    """
    incoming = materialize(
        arrivals.select(
            *RECORD_COLUMNS, "arrival_seq", F.col("received_at").alias("known_from")
        )
    )
    stored = get_matching_rates(rates, incoming).select(
        *RECORD_COLUMNS, F.col("updated_at").alias("known_from")
    )
    entries = incoming.unionByName(stored, allowMissingColumns=True)

    def flag_changes(df: DataFrame, window: WindowSpec) -> DataFrame:
        content = F.struct(*CONTENT_COLUMNS)
        return df.withColumn("is_new", ~content.eqNullSafe(F.lag(content).over(window)))

    is_new = F.col("is_new")
    return (
        OrderedGroups.of(
            entries,
            KEY_COLUMNS,
            ["arrival_seq"],
            reach=1,
            max_rows=2 * incoming.count(),
        )
        .nearby(flag_changes)
        .running(version=sum_of(is_new.cast("int")))
        .later(successor=min_of(F.when(is_new, F.struct("arrival_seq", "known_from"))))
        .to_frame()
        .filter(is_new)
        .select(
            *KEY_COLUMNS,
            F.col("version").cast("int"),
            "arrival_seq",
            *CONTENT_COLUMNS,
            "known_from",
            F.col("successor.known_from").alias("known_to"),
        )
    )


def trace_rate_provenance(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """As-of join each request to the latest valid arrival for its pair received by request time.

    Arrivals are ranked by event time, so a late-arriving older row never replaces a newer one.
    """
    rate = F.struct("timestamp", "arrival_seq", "data_source", "received_at", "close")
    known_rates = arrivals.filter(is_not_future_dated()).select(
        "currency_pair",
        F.col("received_at").alias("known_at"),
        rate.alias("any_rate"),
        F.when(is_ohlc_bar(), rate).alias("bar"),
    )
    rate_requests = requests.select(
        "request_id",
        "require_ohlc",
        build_pair().alias("currency_pair"),
        F.col("requested_at").alias("known_at"),
    )
    joined = greatest_as_of(
        rate_requests, known_rates, ["currency_pair"], "known_at", ["request_id"]
    )
    selected_rate = F.when(F.col("require_ohlc"), F.col("bar")).otherwise(
        F.col("any_rate")
    )
    output_fields = ["arrival_seq", "data_source", "timestamp", "received_at", "close"]
    return joined.select(
        "request_id",
        "currency_pair",
        *(selected_rate[name].alias(name) for name in output_fields),
    )
