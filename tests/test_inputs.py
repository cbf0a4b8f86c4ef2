"""Refreshes over growing input, reports over an earlier warehouse, and JSON files with broken lines."""

import json
import shutil
from collections import Counter
from dataclasses import replace

import pandas as pd
import pytest

from ledgerline import jobs
from ledgerline.operators.dedupe import keep_first
from ledgerline.plans import audits, history
from ledgerline.plans.runs import DeliveredRun, SalesRun, sales_run
from ledgerline.plans.silver import stacked
from ledgerline.sources import warehouse
from ledgerline.sources.feeds import FEED_A, FEED_B
from ledgerline.sources.tables import INPUT_TABLES, load_sources
from ledgerline.sources.workspace import session_workspace


def test_refresh_reads_files_delivered_since_the_last_one(spark, data_root, tmp_path):
    source, folder = f"{data_root}/sf0.001", str(tmp_path / "feeds")
    for name in ("feed_b_transactions", "department_map", "region_map"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    feed = spark.read.parquet(f"{source}/feed_a_orders.parquet")
    feed.where("ingest_seq % 2 = 0").write.parquet(f"{folder}/feed_a_orders.parquet")
    jobs.full_refresh(spark, folder)
    half = sales_run(spark, folder).silver().count()
    feed.where("ingest_seq % 2 = 1").write.mode("append").parquet(f"{folder}/feed_a_orders.parquet")
    jobs.full_refresh(spark, folder)
    whole = jobs.monthly_revenue(spark, folder)
    assert sales_run(spark, folder).silver().count() > half
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, jobs.monthly_revenue(spark, source).collect()))
    assert jobs.report_overview(spark, folder).collect() == jobs.report_overview(spark, source).collect()


def test_reports_read_an_earlier_warehouse_and_build_nothing(spark, data_root):
    folder = f"{data_root}/sf0.001"
    jobs.full_refresh(spark, folder)
    later = SalesRun(spark, folder, session_workspace(spark))
    later.ensure_published()
    assert later.current == {} and later.published("monthly_revenue").count() > 0
    later.database = "never_published"
    with pytest.raises(warehouse.WarehouseNotPublished):
        later.published("monthly_revenue")


@pytest.fixture
def feeds(spark, data_root, tmp_path):
    """A copy of the stored feeds and maps, one file each, that tests may change."""
    source, folder = f"{data_root}/sf0.001", tmp_path / "feeds"
    folder.mkdir()
    for name in INPUT_TABLES:
        shutil.copyfile(f"{source}/{name}.parquet", folder / f"{name}.parquet")
    return folder


STORED = [jobs.company_comparison, jobs.monthly_revenue, jobs.quality_report, jobs.rejected_rows_quarantine, jobs.duplicate_order_audit,
          jobs.dedupe_line_loss, jobs.silver_incremental_merge]


def test_results_follow_a_replaced_file(spark, feeds, tmp_path):
    """A feed file is replaced under its own name, half as long: every job then equals that of a folder first seen."""
    for job in STORED:
        job(spark, str(feeds)).count()
    feed = pd.read_parquet(feeds / "feed_a_orders.parquet")
    feed[::2].to_parquet(feeds / "feed_a_orders.parquet", coerce_timestamps="us")
    fresh = tmp_path / "fresh"
    shutil.copytree(feeds, fresh)
    for job in STORED:
        assert Counter(map(str, job(spark, str(feeds)).collect())) == Counter(map(str, job(spark, str(fresh)).collect())), job.__name__


def test_silver_from_files_without_sequence_or_arrival(spark, data_root, tmp_path):
    """Eight business columns only, over files of equal base names in two folders, with columns in different orders."""
    source = f"{data_root}/sf0.001"
    feed_a = pd.read_parquet(f"{source}/feed_a_orders.parquet").sort_values("ingest_seq", kind="stable")[list(FEED_A.business_columns)]
    feed_b = pd.read_parquet(f"{source}/feed_b_transactions.parquet").sort_values("ingest_seq", kind="stable")[list(FEED_B.business_columns)]
    for k, part in enumerate(("0/x", "0/y", "1/x z")):
        first, last = len(feed_a) * k // 3, len(feed_a) * (k + 1) // 3
        (tmp_path / f"a{k}").mkdir()
        columns = feed_a.columns if k != 1 else feed_a.columns[::-1]
        feed_a[first:last][columns].to_csv(tmp_path / f"a{k}" / f"{k} part.csv", index=False)
        records = feed_b[len(feed_b) * k // 3 : len(feed_b) * (k + 1) // 3].to_dict("records")
        (tmp_path / "b" / part).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "b" / f"{part[0]}" / f"{k}.json").write_text(json.dumps(records) if k == 1 else "\n".join(map(json.dumps, records)) + '\n{"transactionId"')
    (tmp_path / "a").mkdir()
    for k in range(3):
        (tmp_path / f"a{k}").rename(tmp_path / "a" / str(k))
    run = DeliveredRun(spark, str(tmp_path / "a"), str(tmp_path / "b"), source)
    assert Counter(map(str, run.silver().collect())) == Counter(map(str, sales_run(spark, source).silver().collect()))
    assert Counter(map(str, run.quality_report().collect())) == Counter(map(str, sales_run(spark, source).quality_report().collect()))
    assert sorted(r.file.rsplit("/", 1)[1] for r in run.malformed().collect()) == ["0.json", "2.json"]


def test_resends_leave_out_lines_without_id_or_name(spark, data_root):
    """For company A, NA tokens and empty text are missing; for company B only null is."""
    def feed(spec):
        rows = [("X-1", "Tea", "1", 1), ("X-1", "Tea", "2", 2), ("NA", "Tea", "1", 3), ("NA", "Tea", "2", 4), ("", "Tea", "1", 5), ("", "Tea", "2", 6),
                ("X-2", "n/a", "1", 7), ("X-2", "n/a", "2", 8), (None, "Tea", "1", 9), (None, "Tea", "2", 10)]
        names = {spec.raw("order_id"): 0, spec.raw("product_name"): 1, spec.raw("quantity"): 2, "ingest_seq": 3}
        return spark.createDataFrame([tuple(r[names[f.name]] if f.name in names else None for f in spec.text_schema()) for r in rows], spec.text_schema())

    sources = replace(load_sources(spark, f"{data_root}/sf0.001"), feed_a=feed(FEED_A), feed_b=feed(FEED_B))
    found = Counter(r.source for r in audits.conflicting_resends(sources).collect())
    assert found == {"Company A": 1, "Company B": 4}


def test_kept_rows_are_built_without_silver(spark, data_root):
    run = SalesRun(spark, f"{data_root}/sf0.001", session_workspace(spark))
    assert run.kept().count() > 0
    assert set(run.current) == {"kept"}


def test_order_lines_are_shuffled_once(spark, data_root):
    sources = load_sources(spark, f"{data_root}/sf0.001")
    for found, shuffles in ((history.order_line_history(sources), 1), (audits.conflicting_resends(sources), 2)):
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == shuffles


def test_line_loss_deals_no_rows_for_their_copies(spark, data_root):
    lines = stacked(load_sources(spark, f"{data_root}/sf0.001"))
    plan = audits.dedupe_line_loss(lines, keep_first(lines))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(source_rank" not in plan and "hashpartitioning(ingest_seq" not in plan
