"""Strict table reading, catalog writes, report jobs and the delivery upsert."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from helpers import d, rows
from pyspark.sql import functions as F

from orderlens.operators import cleaning, delivery, loyalty, upsert
from orderlens.plans import jobs
from orderlens.sources import SchemaMismatchError, check_every_file, read_raw, save_table


@pytest.fixture(scope="module")
def raw_dir(spark, kitchen, shop):
    folder = tempfile.mkdtemp(prefix="raw-")
    for name, df in {**kitchen, **shop}.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_read_raw_rejects_missing_or_retyped_columns(spark):
    folder = tempfile.mkdtemp(prefix="bad-")
    spark.createDataFrame([(1, "x")], "product_id int, product_name string").write.parquet(f"{folder}/menu.parquet")
    with pytest.raises(SchemaMismatchError) as err:
        read_raw(spark, folder, "menu")
    assert "missing column price" in str(err.value) and "product_id is int" in str(err.value)


def test_load_raw_tables_counts_written_rows(spark, raw_dir):
    got = dict(rows(jobs.load_raw_tables(spark, raw_dir, database="test_raw")))
    assert got["customer_orders"] == 14 and got["purchases"] == 15 and got["pizza_toppings"] == 12
    assert spark.table("test_raw.runner_orders").count() == 10
    again = dict(rows(jobs.load_raw_tables(spark, raw_dir, database="test_raw")))
    assert again == got


def test_report_jobs_write_every_table(spark, raw_dir):
    loyalty = dict(rows(jobs.run_loyalty_reports(spark, raw_dir, database="test_reports")))
    assert len(loyalty) == 12 and loyalty["customer_spend"] == 3 and loyalty["membership_status"] == 15
    delivery = dict(rows(jobs.run_delivery_reports(spark, raw_dir, database="test_reports",
                                                   clean_database="test_clean")))
    assert delivery["clean_order_lines"] == 14 and delivery["clean_deliveries"] == 10
    assert delivery["order_line_labels"] == 14 and delivery["units_ordered"] == 1
    cleaned = {"clean_order_lines", "clean_deliveries", "clean_deliveries_quarantine"}
    assert set(delivery) == cleaned | set(jobs.delivery_reports(dict.fromkeys(jobs.DELIVERY_TABLES)))


def test_delivery_job_gives_its_reports_rows_that_need_no_shuffle(spark, raw_dir, monkeypatch):
    given = []
    reports = jobs.delivery_reports
    monkeypatch.setattr(jobs, "delivery_reports", lambda tables: given.append(tables) or reports(tables))
    jobs.run_delivery_reports(spark, raw_dir, database="shared_reports", clean_database="shared_clean", buckets=4)
    report = delivery.prep_time_by_order_size(given[0]["customer_orders"], given[0]["runner_orders"])
    assert "Exchange hashpartitioning" not in report._jdf.queryExecution().executedPlan().toString()


def test_refreshed_reports_count_what_changed(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    changes = jobs.refresh_delivery_reports(spark, base, database="fresh_reports", clean_database="fresh_clean").collect()
    assert {r.report for r in changes} == set(jobs.REFRESHED_REPORTS)
    before = jobs.delivery_reports(dict.fromkeys(jobs.DELIVERY_TABLES) | jobs.read_raw_tables(spark, base, jobs.DELIVERY_TABLES))
    for change in changes:
        old, new = (Counter(map(tuple, df.collect())) for df in (before[change.report](), spark.table(f"fresh_reports.{change.report}")))
        assert (change.rows, change.rows_new, change.rows_gone) == (new.total(), (new - old).total(), (old - new).total())
    assert any(r.rows_new for r in changes)


def test_reports_take_deliveries_parsed_before(spark, kitchen):
    # Made up for the test: a repeated row, the same values in other words, gaps and text that isn't a measure.
    odd = [
        (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
        (1, 1, "2020-01-01 18:15:34", "20 km", "32 mins", None),
        (2, None, None, None, None, None),
        (3, 2, "soon", "far", "long", "null"),
        (99, 4, "2020-01-01 18:15:34", "", "0", ""),
    ]
    raw = kitchen["runner_orders"]
    raw = raw.union(spark.createDataFrame(odd, raw.schema))
    for deliveries in (raw, raw.limit(0)):
        direct = jobs.delivery_reports(kitchen | {"runner_orders": deliveries})
        shared = jobs.delivery_reports(kitchen | {"runner_orders": delivery.parsed_deliveries(deliveries)})
        for name in jobs.REFRESHED_REPORTS:
            assert shared[name]().dtypes == direct[name]().dtypes
            assert rows(shared[name]()) == rows(direct[name]()), name


def test_reports_take_shared_baskets_and_ranks(spark, shop):
    # Made up for the test: undated purchases, one off the menu, an unknown buyer, repeated and undated members.
    odd = [("A", None, 1), ("A", None, 1), ("A", d("2021-01-12"), None), ("B", d("2021-01-12"), 9), (None, d("2021-01-01"), 2)]
    purchases = shop["purchases"].union(spark.createDataFrame(odd, shop["purchases"].schema))
    again = [("A", d("2021-01-05")), ("A", None), ("C", None), ("D", d("2021-01-01")), (None, d("2021-01-01"))]
    members = shop["members"].union(spark.createDataFrame(again, shop["members"].schema))
    menu = shop["menu"].union(spark.createDataFrame([(3, "ramen twice", None)], shop["menu"].schema))
    for bought in (purchases, purchases.limit(0)):
        t = {"purchases": bought, "members": members, "menu": menu}
        direct = jobs.loyalty_reports(t)
        shared = jobs.loyalty_reports(
            {**t, "member_baskets": loyalty.member_baskets(members, bought), "member_purchase_rank": direct["member_purchase_rank"]()}
        )
        for name in direct:
            assert shared[name]().dtypes == direct[name]().dtypes
            assert rows(shared[name]()) == rows(direct[name]()), name


def test_loyalty_job_counts_baskets_and_ranks_once(spark, raw_dir, monkeypatch):
    calls = Counter()
    for name in ("daily_baskets", "_member_days"):
        usual = getattr(loyalty, name)
        monkeypatch.setattr(loyalty, name, lambda *tables, name=name, usual=usual: calls.update([name]) or usual(*tables))
    written = dict(rows(jobs.run_loyalty_reports(spark, raw_dir, database="shared_loyalty")))
    assert calls == {"daily_baskets": 1, "_member_days": 1}
    assert set(written) == set(jobs.loyalty_reports(dict.fromkeys(jobs.LOYALTY_TABLES)))


def test_delivery_history_ends_with_the_current_records(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    history = jobs.write_delivery_history(spark, base, database="history_clean")
    current = jobs.merge_deliveries(spark, base, database="history_clean")
    assert rows(history.where("is_current").select(*current.columns)) == rows(current)


def test_upsert_keeps_the_highest_change_in_any_order(spark, kitchen):
    raw = kitchen["runner_orders"]

    def change(number, courier):
        row = [(6, courier, "2020-01-08 21:30:00", "5km", "12 mins", None)]
        return spark.createDataFrame(row, raw.schema).withColumn("change_id", F.lit(number).cast("bigint"))

    first = upsert.upsert_deliveries(None, raw.withColumn("change_id", F.lit(0).cast("bigint")))
    assert rows(first.drop("change_id")) == rows(cleaning.clean_deliveries(raw))
    merged = upsert.upsert_deliveries(first, change(5, 2))
    assert {r.order_id: r.runner_id for r in merged.collect()}[6] == 2 and merged.count() == 10
    assert rows(upsert.upsert_deliveries(merged, change(4, 3))) == rows(merged)
    assert rows(upsert.upsert_deliveries(merged, change(5, 2))) == rows(merged)


def test_a_new_version_only_moves_the_catalog_entry(spark):
    save_table(spark.range(3), "moves", "numbers")
    statements = []
    run = type(spark).sql
    type(spark).sql = lambda self, text, *a, **b: statements.append(text) or run(self, text, *a, **b)
    try:
        save_table(spark.range(5), "moves", "numbers")
    finally:
        type(spark).sql = run
    assert spark.table("moves.numbers").count() == 5
    assert any("SET LOCATION" in s for s in statements) and not any("DROP" in s for s in statements)


@pytest.mark.parametrize(
    "other",
    [
        "1L as product_id, 'x' as product_name",
        "1L as product_id, 'x' as product_name, 2 as price, 3 as extra",
        "1L as product_id, 'x' as product_name, '2' as price",
    ],
)
def test_every_file_is_checked(spark, tmp_path, other):
    path = str(tmp_path / "menu.parquet")
    spark.sql("select 1L as product_id, 'x' as product_name, 2 as price").coalesce(1).write.parquet(path)
    check_every_file(spark, str(tmp_path), "menu")
    spark.sql("select 1L as product_id, 'x' as product_name, cast(null as int) as price").write.mode("append").parquet(path)
    check_every_file(spark, str(tmp_path), "menu")
    right = set(spark.read.parquet(path).inputFiles())
    spark.sql(f"select {other}").coalesce(1).write.mode("append").parquet(path)
    (wrong,) = {f"file://{file}" for file in map(str, (tmp_path / "menu.parquet").glob("*.parquet"))} - right
    with pytest.raises(SchemaMismatchError, match=os.path.basename(wrong)) as failed:
        check_every_file(spark, str(tmp_path), "menu")
    assert not any(os.path.basename(file) in str(failed.value) for file in right)


def test_checking_files_takes_as_many_jobs_for_many_as_for_few(spark, tmp_path):
    group = "file-check"
    spark.range(200).selectExpr("id as product_id", "'x' as product_name", "2 as price").repartition(40).write.parquet(str(tmp_path / "menu.parquet"))
    spark.sparkContext.setJobGroup(group, "")
    check_every_file(spark, str(tmp_path), "menu")
    jobs_run = spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    spark.sparkContext.setJobGroup("", "")
    assert len(jobs_run) < 10


def test_from_rows_casts_text_like_an_insert_script(spark):
    from orderlens.sources import from_rows

    menu = from_rows(spark, "menu", [("1", "sushi", "10"), (2, "curry", 15)])
    assert menu.dtypes == [("product_id", "bigint"), ("product_name", "string"), ("price", "int")]
    assert rows(menu) == [(1, "sushi", 10), (2, "curry", 15)]
    lines = from_rows(spark, "customer_orders", [(1, 101, 1, "", None, "2020-01-01 18:05:02")])
    assert lines.collect()[0].order_time.hour == 18
    with pytest.raises(Exception):
        from_rows(spark, "menu", [("x", "bad", "ten")]).collect()


def test_delivery_job_tables_equal_direct_reports(spark, data_dir):
    from orderlens.plans import reports

    base = os.path.join(data_dir, "odd")
    written = dict(rows(jobs.run_delivery_reports(spark, base, database="odd_reports", clean_database="odd_clean",
                                                  buckets=8)))
    for name in jobs.delivery_reports({n: None for n in ("customer_orders", "runner_orders", "runners",
                                                          "pizza_names", "pizza_recipes", "pizza_toppings")}):
        direct = rows(getattr(reports, name)(spark, base))
        assert rows(spark.table(f"odd_reports.{name}")) == direct, name
        assert written[name] == len(direct)
