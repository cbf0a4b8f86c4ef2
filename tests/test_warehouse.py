"""Publishing, reading published tables and CSV round trips."""

import os

import pytest

from ledgerline import jobs
from ledgerline.plans import reports
from ledgerline.plans.runs import sales_run
from ledgerline.sources import warehouse


def test_missing_warehouse_raises(spark):
    with pytest.raises(warehouse.WarehouseNotPublished):
        warehouse.scan_published(spark, "monthly_revenue", "no_such_warehouse")


def test_publish_skips_and_drops_missing_inputs(spark, data_root):
    run = sales_run(spark, os.path.join(data_root, "sf0.001"))
    run.full_refresh()
    stored = {name: None for name in warehouse.PUBLISHED_TABLES}
    stored[warehouse.SILVER_TABLE] = run.current["silver"]
    result = {r.table_name: (r.status, r.row_count) for r in warehouse.publish(spark, stored, run.database).collect()}
    assert result["monthly_revenue"] == ("skipped", None)
    assert result[warehouse.SILVER_TABLE][0] == "loaded"
    with pytest.raises(warehouse.WarehouseNotPublished):
        warehouse.scan_published(spark, "monthly_revenue", run.database)
    run.publish()


def test_refresh_twice_same_tables_and_csv_round_trip(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = sorted(tuple(r) for r in jobs.full_refresh(spark, folder).collect())
    second = sorted(tuple(r) for r in jobs.full_refresh(spark, folder).collect())
    assert first == second and all(r[1] == "loaded" for r in first)
    exported = {r.table_name: r.row_count for r in jobs.export_csv(spark, folder).collect()}
    assert exported == {r[0]: r[2] for r in first}
    silver = [tuple(r) for r in jobs.bronze_to_silver(spark, folder).collect()]
    reread = [tuple(r) for r in jobs.scan_silver(spark, folder).collect()]

    def key(row):
        return tuple((v is None, str(v)) for v in row)

    assert sorted(silver, key=key) == sorted(reread, key=key)


def test_reports_of_a_later_session_read_a_folder_only(spark, data_root, tmp_path, caplog):
    """The plain reports equal those over the catalog's tables; parameters are checked; nothing published is touched."""
    run = sales_run(spark, os.path.join(data_root, "sf0.001"))
    folder = str(tmp_path / "warehouse")
    with pytest.raises(warehouse.WarehouseNotPublished, match="nothing has been published"):
        warehouse.open_folder(spark, folder)
    warehouse.publish_to_folder(run.silver(), folder)
    first = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    tables = warehouse.open_folder(spark.newSession(), folder)
    rows = lambda frame: [tuple(r) for r in frame.collect()]
    plain = {"overview": jobs.report_overview, "monthly": jobs.report_monthly, "categories": jobs.report_categories, "regions": jobs.report_regions,
             "companies": jobs.report_companies, "payment_modes": jobs.report_payment_modes}
    for name, job in plain.items():
        expected = job(spark, run.base)
        assert rows(reports.run_report(tables, name).select(expected.columns)) == rows(expected), name
    top = rows(reports.run_report(tables, "top_products").drop("position"))
    category = top[3][1]
    assert top == rows(jobs.top_products(spark, run.base))
    assert rows(reports.run_report(tables, "top_products", category=category, limit=2).drop("position")) == [r for r in top if r[1] == category][:2]
    assert [r.month for r in reports.run_report(tables, "monthly", month="2023-06").collect()] == ["2023-06"]
    assert reports.run_report(tables, "top_products", category="it's none").isEmpty() and category in caplog.text
    for wrong in ({"report": "weekly"}, {"report": "top_products", "limit": 0}):
        with pytest.raises(ValueError):
            reports.run_report(tables, **wrong)
    warehouse.publish_to_folder(run.silver().where("source_company = 'Company A'"), folder)
    assert tables("company_comparison").count() == 2 and warehouse.open_folder(spark, folder)("company_comparison").count() == 1
    assert all(p.stat().st_mtime_ns == changed for p, changed in first.items())
