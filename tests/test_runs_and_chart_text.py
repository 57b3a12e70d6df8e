"""Processing times of micro-batches, and prices as the chart writes them."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tickwise.functions.money import chart_rupee_text
from tickwise.operators.batch_runs import BLOCK, processing_profile
from tickwise.plans import reports
from tickwise.sources.tables import BATCH_RUNS_SCHEMA


def test_profile_takes_the_last_run_and_links_distant_batches(spark):
    start = datetime(2024, 3, 4)
    at = lambda seconds: None if seconds is None else start + timedelta(seconds=seconds)
    runs = [
        (1, 0, at(0), at(90)),
        (2, 1, at(100), None),
        (3, 1, at(130), at(130.5)),
        (3, 1, at(130), at(130.5)),
        (4, 5 * BLOCK, at(200), None),
        (5, 5 * BLOCK + 1, at(260), at(259)),
    ]
    rows = processing_profile(spark.createDataFrame(runs, BATCH_RUNS_SCHEMA)).orderBy("batch_id").collect()
    assert [(r.batch_id, r.runs, r.duration_seconds, r.interval_seconds, r.over_cadence) for r in rows] == [
        (0, 1, 90.0, None, True),
        (1, 2, 0.5, 130.0, False),
        (5 * BLOCK, 1, None, 70.0, None),
        (5 * BLOCK + 1, 1, -1.0, 60.0, False),
    ]


def test_chart_prices(spark):
    expected = {
        "5223061.50": ("₹52,23,062", "₹52,23,061.5"),
        "180000.00": ("₹1,80,000", "₹1,80,000"),
        "0.05": ("₹0", "₹0.05"),
        "-0.40": ("₹-0", "₹-0.4"),
        "-1234.50": ("₹-1,235", "₹-1,234.5"),
        "999.99": ("₹1,000", "₹999.99"),
        None: (None, None),
    }
    prices = spark.createDataFrame([(None if x is None else Decimal(x),) for x in expected], "price decimal(18,2)")
    texts = prices.select(chart_rupee_text(F.col("price"), 0), chart_rupee_text(F.col("price"), 2))
    assert [tuple(row) for row in texts.collect()] == list(expected.values())


def test_every_stored_summary_has_its_chart_price(spark, data_dir):
    folder = f"{data_dir}/odd"
    texts = reports.chart_price_text(spark, folder)
    assert texts.columns == ["id", "axis_text", "tooltip_text"]
    assert texts.count() == spark.read.parquet(f"{folder}/summary_store.parquet").count()
