"""Live report of routes opened both ways: a route and its return, recorded within some hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routerank.functions.timestamps import with_zoned_time
from routerank.params import check_delay, duration_seconds
from routerank.schemas import TIMED_ROUTE_SCHEMA
from routerank.streaming.batch_memory import BatchMemory
from routerank.streaming.runner import start_query, state_conf, with_trigger
from routerank.streaming.sources import route_file_stream
from routerank.workspace import create_folder

ROUND_TRIP_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("airline", "sourceAirport", "destinationAirport")]
    + [T.StructField(c, T.TimestampType()) for c in ("outboundTs", "returnTs")]
)


def round_trips(outbound: DataFrame, inbound: DataFrame, within: str) -> DataFrame:
    """Pairs of a route and a later return route of the same airline, at most ``within`` apart.

    Repeated rows each form their own pairs.
    """
    back = inbound.select(
        F.col("airline").alias("_airline"), F.col("sourceAirport").alias("_from"),
        F.col("destinationAirport").alias("_to"), F.col("eventTs").alias("returnTs"),
    )
    out = outbound.select("airline", "sourceAirport", "destinationAirport", F.col("eventTs").alias("outboundTs"))
    pair = f"""airline = _airline AND sourceAirport = _to AND destinationAirport = _from
        AND returnTs > outboundTs AND returnTs <= outboundTs + INTERVAL {within}"""
    return out.join(back, F.expr(pair)).select(*ROUND_TRIP_SCHEMA.names)


def _after(latest: int | None, watermark: str, time: Column) -> Column:
    """Whether ``time`` lies after ``latest``, cut to milliseconds, less the watermark's delay."""
    if latest is None:
        return F.lit(True)
    return time > latest // 1000 * 1000 - int(duration_seconds(watermark) * 1_000_000)


def start_round_trip_report(
    spark: SparkSession,
    landing_dir: str,
    report_dir: str,
    checkpoint_dir: str,
    *,
    within: str = "12 hours",
    watermark: str = "15 seconds",
    schema: T.StructType = TIMED_ROUTE_SCHEMA,
    max_files_per_trigger: int | None = 1,
    trigger_seconds: int | None = 10,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the report: each batch adds the pairs that its files complete, as Parquet in ``report_dir``.

    Rows that can still form a pair wait as Parquet in the checkpoint folder, and each batch joins its
    own rows with them. Rows that arrive behind the watermark are left out: those at or before the
    latest time of all batches but the last one, less ``watermark``. ``state_partitions`` sets the
    number of partitions of the joins.
    """
    check_delay(watermark)
    check_delay(within)
    routes = with_zoned_time(route_file_stream(spark, landing_dir, schema, max_files_per_trigger), "eventTs")
    create_folder(spark, report_dir)
    memory = f"{checkpoint_dir.rstrip('/')}/memory"
    arrived_rows, open_rows, clock = (BatchMemory(f"{memory}/{name}") for name in ("arrived", "open", "clock"))
    time = F.unix_micros("eventTs")

    def report(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        timed = batch.select("airline", "sourceAirport", "destinationAirport", "eventTs").where("eventTs IS NOT NULL")
        arrived = arrived_rows.keep(timed, batch_id)
        newest = arrived.agg(F.max(time).alias("newest"), F.lit(None).cast("bigint").alias("before"))
        known = clock.earlier(newest, batch_id).first()
        last, before = known if known else (None, None)
        found = max((t for t in (last, newest.first()["newest"]) if t is not None), default=None)
        clock.keep(session.createDataFrame([(found, last)], newest.schema), batch_id)

        new = arrived.where(_after(before, watermark, time))
        waiting = open_rows.earlier(new, batch_id)
        pairs = round_trips(new, new.union(waiting), within).union(round_trips(waiting, new, within))
        pairs.write.mode("overwrite").parquet(f"{report_dir.rstrip('/')}/batchId={batch_id}")
        # The next batch takes rows after this time; what lies further back can pair with none of them.
        can_pair = _after(last, watermark, F.unix_micros(F.col("eventTs") + F.expr(f"INTERVAL {within}")))
        named = "airline IS NOT NULL AND sourceAirport IS NOT NULL AND destinationAirport IS NOT NULL"
        open_rows.keep(new.union(waiting).where(can_pair).where(named), batch_id)

    writer = routes.writeStream.foreachBatch(report).option("checkpointLocation", checkpoint_dir)
    return start_query(spark, with_trigger(writer, trigger_seconds), state_conf(None, state_partitions))
