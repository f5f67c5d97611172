"""Incremental jobs on Structured Streaming.

Every job reads Parquet files as they arrive, keeps its progress and state in
a checkpoint folder on shared storage, and writes durable outputs, so a
stopped or failed run resumes where it left off without losing or
double-counting input. ``Trigger.AvailableNow`` processes what has arrived
and stops, which suits scheduled runs; the same queries run continuously
with a processing-time trigger.

State: deduplication keeps one entry per ticket id (a RocksDB state store
when the session configures one), which is what "a copy may arrive however
late" requires; aggregations keep one entry per group.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.money import money_sum, order_line_total
from waybill.session import output_dir
from waybill.sources.schemas import ALL_DDL, MONEY, schema_of
from waybill.sources.tables import Tables, table_path


def stream_source(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single local file as a one-file glob."""
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return path


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` under ``path`` with the declared schema."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(path))


def _store(rows: DataFrame, folder: str, batch: int) -> None:
    """Write the rows of a batch to a folder of their own; a batch that runs again gets another."""
    rows.write.parquet(os.path.join(folder, f"batch={batch}", f"attempt={time.time_ns()}"))


def stored_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """What all batches have stored in ``folder``; of a batch that ran more than once, its last attempt."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(os.path.join(folder, "batch=-1", "attempt=0"))
    rows = spark.read.schema(f"{schema}, batch bigint, attempt bigint").parquet(folder)
    last = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return rows.join(last, ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def _run_split(stream: DataFrame, known: DataFrame, key: str, summarise: Callable[[DataFrame], DataFrame],
               sums_dir: str, unknown_dir: str, checkpoint_dir: str) -> None:
    """Process what has arrived: sums of the rows whose ``key`` is in ``known``, and the other rows as they are."""
    known = known.withColumn("_known", F.lit(True))

    def store(batch: DataFrame, number: int) -> None:
        rows = batch.join(known, key, "left").persist()
        _store(summarise(rows.where("_known")), sums_dir, number)
        _store(rows.where("_known IS NULL").select(*batch.columns), unknown_dir, number)
        rows.unpersist()

    (stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())


def run_ticket_sales(tickets: DataFrame, trips: DataFrame, out_dir: str,
                     checkpoint_dir: str) -> tuple[DataFrame, DataFrame]:
    """Seats sold and revenue per trip from a stream of tickets, and the tickets that name no trip.

    ``tickets`` is a streaming DataFrame; ``trips`` a static table. Copies of
    a ticket id count once however late they arrive. Each micro-batch adds its
    own sums to ``out_dir/sales`` and its tickets without a trip to
    ``out_dir/unknown_trips``; the results cover all batches so far.
    """
    spark = trips.sparkSession
    sales_dir, unknown_dir = os.path.join(out_dir, "sales"), os.path.join(out_dir, "unknown_trips")
    _run_split(tickets.dropDuplicates(["ticket_id"]), trips.select("schedule_id").distinct(), "schedule_id",
               lambda rows: rows.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("tickets_sold"),
                                                            money_sum("cost").alias("revenue")),
               sales_dir, unknown_dir, checkpoint_dir)
    sales = (stored_rows(spark, sales_dir, f"schedule_id bigint, tickets_sold bigint, revenue {MONEY}")
             .groupBy("schedule_id").agg(F.sum("tickets_sold").alias("tickets_sold"),
                                         money_sum("revenue").alias("revenue")))
    return sales, stored_rows(spark, unknown_dir, ALL_DDL["tickets"])


def ticket_sales_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Seats sold and revenue per trip, computed incrementally from the ticket files.

    A run with the folders of an earlier one continues it: only files that
    have arrived since are read. Without ``out_dir`` the run starts afresh.
    """
    out = out_dir or output_dir(spark, "ticket-sales-stream")
    tickets = read_stream(spark, table_path(base_dir, "tickets"), "tickets", max_files_per_trigger)
    return run_ticket_sales(tickets, Tables(spark, base_dir).trips, out,
                            checkpoint_dir or os.path.join(out, "_checkpoints"))[0]


TICKET_SALES_STREAM_SQL = """
WITH k AS (SELECT DISTINCT ON (ticket_id) * FROM tickets)
SELECT k.schedule_id, count(*) AS tickets_sold, CAST(sum(k.cost) AS DECIMAL(19,2)) AS revenue
FROM k WHERE k.schedule_id IN (SELECT schedule_id FROM trips) GROUP BY k.schedule_id
"""


def load_tickets_incrementally(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Load the ticket files that have arrived in ``source_dir`` into a deduplicated table.

    One row per ticket id ends in ``table_dir``: the state store remembers
    every id written, and the Parquet sink's commit log makes each micro-batch
    land exactly once. Files already processed are recorded in the checkpoint,
    so a rerun after a stop continues with the files not yet loaded.
    """
    tickets = read_stream(spark, source_dir, "tickets", max_files_per_trigger)
    q = (tickets.dropDuplicates(["ticket_id"]).writeStream.outputMode("append").format("parquet")
         .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def run_order_revenue(details: DataFrame, headers: DataFrame, out_dir: str,
                      checkpoint_dir: str) -> tuple[DataFrame, DataFrame]:
    """Daily revenue from a stream of order lines joined to static order headers, and the lines without a header.

    Each micro-batch adds its own sums to ``out_dir/daily`` and its lines
    without a header to ``out_dir/orphan_lines``; the results cover all batches
    so far.
    """
    spark = headers.sparkSession
    daily_dir, orphan_dir = os.path.join(out_dir, "daily"), os.path.join(out_dir, "orphan_lines")
    _run_split(details, headers.select("orderid", "orderdate"), "orderid",
               lambda rows: rows.groupBy("orderdate").agg(F.count(F.lit(1)).alias("lines"),
                                                          money_sum(order_line_total()).alias("revenue")),
               daily_dir, orphan_dir, checkpoint_dir)
    daily = (stored_rows(spark, daily_dir, f"orderdate date, lines bigint, revenue {MONEY}")
             .groupBy("orderdate").agg(F.sum("lines").alias("lines"), money_sum("revenue").alias("revenue")))
    return daily, stored_rows(spark, orphan_dir, ALL_DDL["order_details"])


def order_revenue_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily revenue computed incrementally from the order-line files.

    A run with the folders of an earlier one continues it: only files that
    have arrived since are read. Without ``out_dir`` the run starts afresh.
    """
    out = out_dir or output_dir(spark, "order-revenue-stream")
    details = read_stream(spark, table_path(base_dir, "order_details"), "order_details", max_files_per_trigger)
    return run_order_revenue(details, Tables(spark, base_dir).order_headers, out,
                             checkpoint_dir or os.path.join(out, "_checkpoints"))[0]


ORDER_REVENUE_STREAM_SQL = """
SELECT o.orderdate, count(*) AS lines,
       CAST(sum(CAST(round_even(d.unitprice * d.qty * (1 - d.discount), 2) AS DECIMAL(19,2))) AS DECIMAL(19,2))
         AS revenue
FROM order_details d JOIN order_headers o ON d.orderid = o.orderid GROUP BY o.orderdate
"""
