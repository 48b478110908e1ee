"""Empty inputs, k = 0 and other boundaries."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from staylens.operators import segments as seg
from staylens.operators.ranking import top_k
from staylens.operators.repeats import repeat_summary, row_count
from staylens.operators.sketches import approx_top_k
from staylens.plans import jobs
from staylens.schema import HOTEL_KEY, LOG_SCHEMA


def empty_log(spark):
    return spark.createDataFrame([], LOG_SCHEMA)


def test_rankings_on_empty_log(spark):
    log = empty_log(spark)
    assert seg.couples_top_hotels(log).collect() == []
    assert seg.domestic_top_country(log).collect() == []
    assert seg.segment_top_hotels_one_pass(log).collect() == []
    assert seg.hotel_popularity_ranking(log).collect() == []
    assert seg.couples_top_hotels_per_country(log).collect() == []
    assert approx_top_k(log, HOTEL_KEY, 3).collect() == []


def test_counts_on_empty_log(spark):
    log = empty_log(spark)
    assert tuple(repeat_summary(log).first()) == (0, 0, 0)
    assert row_count(log).first()["row_count"] == 0


def test_k_zero_and_k_larger_than_groups(make_log):
    log = make_log([(0, 2, 0, 66, 2, 50, 1), (0, 2, 0, 66, 2, 50, 2)])
    counts = seg.couples_hotel_counts(log)
    assert top_k(counts, HOTEL_KEY, 0).collect() == []
    assert len(top_k(counts, HOTEL_KEY, 10).collect()) == 2


def test_repeat_summary_counts_nulls_as_equal(spark, make_log):
    log = make_log([(0, 2, 0, 66, 2, 50, 1)] * 3 + [(1, 2, 0, 66, 2, 50, 1)])
    log = log.withColumn("orig_destination_distance", F.lit(None).cast("double"))
    assert tuple(repeat_summary(log).first()) == (4, 2, 2)


def test_typed_job_on_empty_table_writes_one_empty_file(spark, tmp_path):
    empty_log(spark).write.parquet(str(tmp_path / "in"))
    out = str(tmp_path / "out")
    assert jobs.families_unbooked_top_hotels_job(spark, str(tmp_path / "in"), out).collect() == []
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 1 and os.path.getsize(files[0]) == 0
