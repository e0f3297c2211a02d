"""Streaming jobs over small made-up order files, run in two arrivals with a
restart in between."""

import pytest
from orderlake.sources import catalog


# Made-up orders: a repeat inside the first file, a repeat arriving late in
# the second file, and a row whose date cannot be read.
FIRST = [("1", "7", "10.00", "3/5/2022 1:00:00 PM"), ("1", "7", "10.00", "3/5/2022 1:00:00 PM"),
         ("2", "7", "5.50", "3/5/2022 2:00:00 PM")]
SECOND = [("1", "7", "10.00", "3/5/2022 1:00:00 PM"), ("3", "8", "n/a", "3/6/2022 9:00:00 AM"),
          ("4", "8", "2.25", "2/30/2022 9:00:00 AM")]


def test_replayed_upsert_changes_nothing(spark):
    from orderlake.sources.catalog import merge_by_key

    # Made-up running totals, merged twice as a replayed micro-batch would be.
    batch = spark.createDataFrame([(7, 4, 35.5), (9, 1, 1.0)], "store_id long, orders long, total_amount double")
    spark.createDataFrame([(7, 2, 20.0), (8, 2, 2.25)], batch.schema).write.mode("overwrite").saveAsTable(
        "silver.replay_totals"
    )
    once = sorted(map(tuple, merge_by_key(batch, "silver.replay_totals", ["store_id"]).collect()))
    twice = sorted(map(tuple, merge_by_key(batch, "silver.replay_totals", ["store_id"]).collect()))
    assert once == twice == [(7, 4, 35.5), (8, 2, 2.25), (9, 1, 1.0)]
