"""What the plans of the main jobs read, parse and shuffle."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from ondine.plans import airings, topic
from ondine.sources import sinks
from ondine.sources import tables as T


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_airings_take_one_shuffle_and_one_parse_per_record(spark, small_dir):
    plan = plan_of(airings.distinct_broadcasts(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert len(re.findall(r"from_json\(StructField\(", plan)) == 1


def test_recent_documents_read_only_the_days_they_need(spark, small_dir, tmp_path):
    history = T.read_history(spark, small_dir)
    sinks.overwrite_days(history, os.path.join(tmp_path, "snapshot_history.parquet"), "snapshot_date")
    found = topic.recent_documents(spark, str(tmp_path))
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan_of(found)).group(1)
    assert "snapshot_date" in filters
    newest = history.agg(F.max("event_time")).first()[0]
    want = {r.doc_id for r in history.select("doc_id", "event_time").collect()
            if r.event_time is not None and (newest - r.event_time).total_seconds() <= 300}
    assert want and {r.doc_id for r in found.collect()} == want


def test_index_shuffles_no_raw_messages(spark, small_dir):
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    for df in (topic.index_snapshots(spark, small_dir), topic.enrich_observations(spark, small_dir)):
        text = df._jdf.queryExecution().explainString(formatted)
        shuffled = re.findall(r"\) Exchange\s*\nInput \[\d+\]: (.*)", text)
        assert shuffled and not [columns for columns in shuffled if re.search(r"\bvalue#", columns)]
