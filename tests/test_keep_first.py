"""Rows are dealt by order id and sorted once; rows without an id never meet in one task."""

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.dedupe import keep_first
from ledgerline.plans.runs import sales_run
from ledgerline.plans.silver import build_silver, stacked
from ledgerline.sources import silver_table
from ledgerline.sources.tables import load_sources


def test_first_row_of_every_id_and_of_every_missing_value(spark):
    ids = F.when(F.col("id") % 2 == 0, F.element_at(F.array(F.lit(None), F.lit(""), F.lit("NA")), (F.col("id") % 3 + 1).cast("int")))
    lines = spark.range(600).select(F.coalesce(ids, F.when(F.col("id") % 2 == 1, F.concat(F.lit("A-"), F.col("id") % 50))).alias("order_id"),
                                    F.lit(1).alias("source_rank"), (1000 - F.col("id")).alias("ingest_seq"), F.col("id").cast("string").alias("name"))
    last = {}
    for row in lines.collect():
        last[row.order_id] = max(last.get(row.order_id, 0), int(row.name))
    kept = keep_first(lines)
    assert sorted(map(str, ((r.order_id, int(r.name)) for r in kept.collect()))) == sorted(map(str, last.items())) and len(last) == 28
    # Of the three sorts, one is over rows with an id, after they are dealt.
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.index("SortAggregate") < plan.index("REPARTITION_BY_COL") < plan.index("Union")


def test_large_buckets_are_merged_by_several_tasks(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(silver_table, "ROWS_PER_TASK", 100)
    sources = load_sources(spark, f"{data_root}/sf0.001")
    # Spark would let one task write such small shares.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table, lines = silver_table.SilverTable(spark, str(tmp_path / "silver"), buckets=2), stacked(sources)
    try:
        for half in (1, 0):
            table.merge(lines.where(F.col("ingest_seq") % 2 == half))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(str, table.silver().collect())) == sorted(map(str, build_silver(sources).collect()))
    assert len([f for f in table.rows().inputFiles() if "bucket=0" in f]) > 1


def test_only_what_a_job_reads_is_stored(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001/"
    run = sales_run(spark, folder)
    assert jobs.duplicate_order_audit(spark, folder).count() > 0 and not run.current
    assert jobs.approx_distinct_products_by_month(spark, folder).count() > 0 and set(run.current) == {"kept"}
