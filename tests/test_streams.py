"""Silver kept current by merges and streams, over stops, repeated batches and replayed rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans.silver import stacked
from ledgerline.sources.feeds import FEED_A, FEED_B
from ledgerline.sources.silver_table import SilverTable
from ledgerline.sources.tables import load_sources
from ledgerline.streaming.feeds import annotated_stream
from ledgerline.streaming.quality_stream import QualityStream
from ledgerline.streaming.silver_stream import SilverStream
from ledgerline.streaming.watermark_stream import ClosingDailyRevenue


def rows(df):
    return Counter(map(str, df.collect()))


@pytest.fixture(scope="module")
def source(spark, data_root):
    return load_sources(spark, f"{data_root}/sf0.001")


class Landing:
    """Folders that feed rows arrive in, and streams over them that run until they have caught up."""

    def __init__(self, spark, source, folder):
        self.spark, self.source, self.folder = spark, source, folder

    def deliver(self, condition="true"):
        for feed, spec in ((self.source.feed_a, FEED_A), (self.source.feed_b, FEED_B)):
            feed.select(*spec.text_schema().fieldNames()).where(condition).write.mode("append").parquet(f"{self.folder}/{spec.table}")

    def run(self, job):
        feeds = [self.spark.readStream.schema(spec.text_schema()).parquet(f"{self.folder}/{spec.table}") for spec in (FEED_A, FEED_B)]
        started = job.start(*feeds, self.source.department_map, self.source.region_map)
        for query in started if isinstance(started, list) else [started]:
            query.awaitTermination()
        return job


@pytest.fixture
def landing(spark, source, tmp_path):
    return Landing(spark, source, str(tmp_path / "landing"))


def test_a_merge_writes_only_the_buckets_its_rows_fall_in(spark, data_root, source, tmp_path):
    table = SilverTable(spark, str(tmp_path / "silver"), buckets=8)
    assert table.rows().count() == 0 and table.monthly_revenue().count() == 0
    cleaned = stacked(source)
    one_id = cleaned.where("order_id is not null").orderBy("source_rank", "ingest_seq").limit(1).select("order_id").first()[0]
    held_back = F.coalesce(F.col("order_id") == one_id, F.lit(False))
    assert table.merge(cleaned.where(~held_back)) == 8
    assert table.merge(cleaned.where(held_back)) == 1
    assert table.replaced().count() == 1
    assert table.merge(cleaned.where("false")) == 0
    assert rows(table.silver()) == rows(jobs.bronze_to_silver(spark, f"{data_root}/sf0.001"))
    assert rows(table.monthly_revenue()) == rows(jobs.monthly_revenue(spark, f"{data_root}/sf0.001"))


def test_an_earlier_row_displaces_a_stored_one_and_a_cut_off_merge_does_not_show(spark, source, tmp_path, monkeypatch):
    table = SilverTable(spark, str(tmp_path / "silver"), buckets=2)
    line = stacked(source).where("unit_price_inr > 0").limit(1).withColumn("order_id", F.lit("X-1"))
    later, first = (line.withColumn("ingest_seq", F.lit(n).cast("long")).withColumn("quantity", F.lit(n).cast("long")) for n in (9, 3))
    table.merge(later)
    with monkeypatch.context() as stopped:
        stopped.setattr("ledgerline.sources.silver_table.month_bucket", None)  # fails once the rows are written
        with pytest.raises(TypeError):
            table.merge(first)
    assert [r.quantity for r in table.silver().collect()] == [9]
    for rows_again in (first, later, first):
        table.merge(rows_again)
        assert [r.quantity for r in table.silver().collect()] == [3]
    total = table.silver().first().line_total_inr
    assert [(r.total_orders, r.total_revenue_inr) for r in table.monthly_revenue().collect()] == [(1, float(total))]
    # A table opened later keeps the number of buckets the table began with.
    assert SilverTable(spark, table.folder, buckets=64).merge(first) == 1 and table.rows().count() == 1


def test_silver_stream_equals_the_batch_after_a_restart_and_a_repeated_batch(spark, data_root, source, landing, tmp_path):
    def job():
        return SilverStream(spark, str(tmp_path / "store"), str(tmp_path / "checkpoint"))

    landing.deliver("ingest_seq % 3 > 0")
    landing.run(job())
    landing.deliver("ingest_seq % 3 = 0")
    stream = landing.run(job())
    batch = annotated_stream(source.feed_a, source.feed_b, source.department_map, source.region_map).where("ingest_seq % 3 = 0")
    stream.add_batch(batch, 1)  # as Spark does when it was stopped before noting the batch as done
    folder = f"{data_root}/sf0.001"
    assert rows(stream.silver()) == rows(jobs.bronze_to_silver(spark, folder))
    assert rows(stream.monthly_revenue()) == rows(jobs.monthly_revenue(spark, folder))
    assert rows(stream.quality_report()) == rows(jobs.quality_report(spark, folder))


def test_quality_stream_counts_every_delivery_and_knows_copies(spark, source, landing, tmp_path):
    def job():
        return QualityStream(spark, str(tmp_path / "store"), str(tmp_path / "checkpoint"))

    assert job().counters().count() == 0
    landing.deliver("received_at < timestamp'2023-09-01'")
    landing.run(job())
    landing.deliver("received_at >= timestamp'2023-09-01'")
    landing.deliver("received_at < timestamp'2023-03-01'")  # copies long after the allowance
    got = landing.run(job()).counters()
    day = F.to_date("received_at").alias("arrival_date")
    every = annotated_stream(source.feed_a, source.feed_b, source.department_map, source.region_map)
    every = every.unionByName(every.where("received_at < timestamp'2023-03-01'"))
    want = every.groupBy(F.col("source_company").alias("source"), day).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(~F.col("kept")).alias("missing_quantity"),
        F.count_if("bad_date").alias("bad_dates"), (F.count(F.lit(1)) - F.countDistinct("ingest_seq")).alias("replayed_rows"))
    assert rows(got) == rows(want)


def test_closed_days_count_replays_once_and_ignore_dates_to_come(spark, source, landing, tmp_path):
    """Company A's rows are made up: one line a day for 20 days, all delivered twice, one of them dated decades ahead."""
    days = spark.range(20).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_A.text_schema().fields if f.name not in ("ingest_seq", "received_at")],
        F.col("id").alias("ingest_seq"), F.timestamp_add("DAY", F.col("id").cast("int"), F.lit("2024-01-01 12:00:00").cast("timestamp")).alias("received_at"))
    date = F.when(F.col("ingest_seq") == 5, "2090-01-01").otherwise(F.date_format("received_at", "yyyy-MM-dd"))
    made_up = days.withColumns({FEED_A.raw("order_date"): date, FEED_A.raw("order_id"): F.col("ingest_seq").cast("string"),
                                FEED_A.raw("quantity"): F.lit("2"), FEED_A.raw("unit_price"): F.lit("1.5")})
    landing.source = type(source)(made_up.union(made_up), source.feed_b.limit(0), source.department_map, source.region_map, "")
    for part in ("ingest_seq < 10", "ingest_seq >= 10", "ingest_seq = 2"):  # the last one comes after its day has closed
        landing.deliver(part)
        job = landing.run(ClosingDailyRevenue(spark, str(tmp_path / "store"), str(tmp_path / "checkpoint")))
    got = {r.order_date.isoformat(): (r.total_orders, r.total_units_sold, r.total_revenue_inr) for r in job.closed_days().collect()}
    assert got == {f"2024-01-{d:02d}": (1, 2, 3.0) for d in range(1, 13) if d != 6}


def test_quality_days_are_summed_by_several_tasks(spark, source, tmp_path):
    stream = QualityStream(spark, str(tmp_path / "store"), str(tmp_path / "checkpoint"))
    batch = annotated_stream(source.feed_a, source.feed_b, source.department_map, source.region_map).withColumnRenamed("source_company", "source")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a stream with state
    spark.sparkContext.setJobGroup("quality days", "")
    try:
        stream._count_into("first", [F.count(F.lit(1)).alias("lines")])(batch, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("quality days") for s in tracker.getJobInfo(job).stageIds]
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in [s.numTasks for s in stages if s]
    assert len(spark.read.parquet(str(tmp_path / "store" / "first")).inputFiles()) == 1
