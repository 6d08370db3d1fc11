"""Streams fed in several landings and micro-batches, with a restart in between,
must end equal to the batch jobs over the same tables."""

from __future__ import annotations

import os
import uuid

import pyarrow.compute as pc
import pytest
import pyarrow.parquet as pq

from helpers import data_dir
from helpers import assert_same_rows, spark_rows
from tidemark.plans import channels
from tidemark.streaming import exports as SE

SF = "sf0.01"


def _land(table_file, order_col, folder, parts, first, last, descending=False):
    """Write parts first..last-1 of the table, sorted by ``order_col``, as separate files."""
    table = pq.read_table(table_file)
    order = "descending" if descending else "ascending"
    table = table.take(pc.sort_indices(table, [(order_col, order)]))
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


@pytest.mark.parametrize("sf", [SF, "odd"])
def test_export_intake_and_weekly_totals(spark, scratch, sf):
    root = f"{data_dir()}/{sf}"
    landing, out, ck = (_fresh(scratch, n) for n in ["land", "out", "ck"])
    _land(f"{root}/export_lines.parquet", "uploaded_at", landing, 8, 0, 5)
    SE.start_export_intake(spark, SE.line_stream(spark, landing, 2), out, ck).awaitTermination()
    _land(f"{root}/export_lines.parquet", "uploaded_at", landing, 8, 5, 8)
    SE.start_export_intake(spark, SE.line_stream(spark, landing, 2), out, ck).awaitTermination()
    daily = channels.parse_channel_exports(spark, root)
    assert_same_rows(spark_rows(SE.read_daily(spark, out)), spark_rows(daily))
    assert_same_rows(spark_rows(SE.read_rejects(spark, out)), spark_rows(channels.export_rejects(spark, root)))
    assert_same_rows(spark_rows(SE.read_weekly(spark, out)), spark_rows(SE.monday_weekly_totals(daily)))
