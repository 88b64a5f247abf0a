"""Streams against batch results, restart safety, load-once bookkeeping and CSV round trips."""

import csv
import datetime as dt
import os
import re
import shutil
import tempfile

import duckdb
import pyarrow.parquet as pq
import builders as B
import pytest
from pyspark.sql import functions as F

from churnlens.operators import changes
from churnlens.plans import merge, reference_sql
from churnlens.sources import csv_export, tables
from churnlens.streaming import current, feed
from churnlens.streaming.runner import BatchLog
from compare import assert_same, duck, rows_of_spark


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _split_by(table_path: str, out_dir: str, order_sql: str, parts: int) -> list[str]:
    """Write the table as `parts` Parquet files in `order_sql` order; return their paths."""
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{table_path}') ORDER BY {order_sql}").arrow()
    rows = rows.read_all() if hasattr(rows, "read_all") else rows
    n = rows.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(rows.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def test_state_stream_survives_restart_and_equals_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="feed-")
    staged = tempfile.mkdtemp(prefix="staged-")
    files = _split_by(tables.table_path(small_dir, "subscription_changes"), staged, "loaded_at, change_id", 4)
    for f in files[:2]:
        shutil.copy(f, work)
    root = tempfile.mkdtemp(prefix="out-")
    subs = tables.subscriptions(spark, small_dir)
    feed.stream_subscription_state(spark, subs, work, root)
    for f in files[2:]:
        shutil.copy(f, work)
    final = feed.stream_subscription_state(spark, subs, work, root)
    batch = changes.apply_subscription_changes(subs, tables.subscription_changes(spark, small_dir))
    assert rows_of_spark(final, final.columns) == rows_of_spark(batch, final.columns)
    assert_same(final, duck(small_dir), reference_sql.ALL["apply_subscription_changes"])


def test_live_mrr_stream_retracts_old_contributions(spark, small_dir):
    work = tempfile.mkdtemp(prefix="feed-")
    staged = tempfile.mkdtemp(prefix="staged-")
    files = _split_by(tables.table_path(small_dir, "subscription_changes"), staged, "loaded_at, change_id", 3)
    root = tempfile.mkdtemp(prefix="out-")
    subs = tables.subscriptions(spark, small_dir)
    for f in files:
        shutil.copy(f, work)
        result = feed.live_mrr_by_plan(spark, subs, work, root)
    assert_same(result, duck(small_dir), reference_sql.ALL["live_mrr_by_plan"])


def test_live_mrr_stream_goes_on_after_a_first_batch_that_was_cut_off(spark, small_dir):
    root, subs = tempfile.mkdtemp(prefix="out-"), tables.subscriptions(spark, small_dir)
    changed = tables.subscription_changes(spark, small_dir)
    merge.merge_into_parts(spark, subs, changed, root, "live_mrr_by_plan_state")
    work = tempfile.mkdtemp(prefix="feed-")
    changed.limit(3).coalesce(1).write.mode("append").parquet(work)
    assert_same(feed.live_mrr_by_plan(spark, subs, work, root), duck(small_dir), reference_sql.ALL["live_mrr_by_plan"])


def test_window_streams_count_redeliveries_once(spark, small_dir):
    work = tempfile.mkdtemp(prefix="feed-")
    _split_by(tables.table_path(small_dir, "subscription_changes"), work, "loaded_at, change_id", 3)
    root = tempfile.mkdtemp(prefix="out-")
    con = duck(small_dir)
    assert_same(current.hourly_change_counts(spark, work, root), con, reference_sql.ALL["hourly_change_counts"])
    assert_same(current.daily_cancellations(spark, work, root), con, reference_sql.ALL["daily_cancellations"])


def test_a_stream_catches_up_in_one_batch(spark, small_dir):
    work, root = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="out-")
    _split_by(tables.table_path(small_dir, "subscription_changes"), work, "loaded_at, change_id", 5)
    assert_same(current.daily_cancellations(spark, work, root), duck(small_dir), reference_sql.ALL["daily_cancellations"])
    assert len(BatchLog(spark, root, "daily_cancellations").versions()) == 1


def test_merge_in_two_loads_equals_one(spark, small_dir):
    subs = tables.subscriptions(spark, small_dir)
    fd = tables.subscription_changes(spark, small_dir)
    cut = fd.agg(F.expr("percentile_approx(loaded_at, 0.5)").alias("c")).first()["c"]
    root = tempfile.mkdtemp(prefix="out-")
    merge.apply_feed(spark, subs, fd.where(F.col("loaded_at") < F.lit(cut)), root)
    twice = merge.apply_feed(spark, subs, fd, root)
    again = merge.apply_feed(spark, subs, fd, root)
    once = changes.apply_subscription_changes(subs, fd)
    cols = once.columns
    assert rows_of_spark(twice, cols) == rows_of_spark(once, cols) == rows_of_spark(again, cols)


def test_a_load_rewrites_only_the_parts_it_touches(spark):
    subs = B.subs(spark, [{"customer_id": f"c{i}"} for i in range(300)])
    change = dict(customer_id="c7", plan="Pro", changed_at=dt.datetime(2026, 7, 2))
    root = tempfile.mkdtemp(prefix="out-")
    before = merge.apply_feed(spark, subs, B.changes(spark, []), root)
    after = merge.apply_feed(spark, subs, B.changes(spark, [change]), root)
    assert sorted((r.customer_id, r.plan) for r in after.collect()) == sorted((f"c{i}", "Pro" if i == 7 else "Starter") for i in range(300))
    old, new = set(before.inputFiles()), set(after.inputFiles())
    assert len(old) > 32 and len(old - new) == len(new - old) == 1
    late = {**change, "plan": "Late", "change_id": 9, "changed_at": dt.datetime(2026, 7, 1)}
    again = merge.apply_feed(spark, subs, B.changes(spark, [change, late, {**change, "op": "delete", "change_id": 10, "customer_id": "c8"}]), root)
    assert {r.customer_id: r.plan for r in again.where("customer_id in ('c7', 'c8')").collect()} == {"c7": "Pro"}


def _brute_parse(path):
    """Plain-Python reading of the customer export rules, for comparison."""
    ints, decs, dates = {"seats", "support_tickets_12mo", "nps_score"}, {"monthly_revenue", "feature_usage_pct"}, \
        {"signup_date", "churn_date"}
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM read_parquet('{path}') "
                      f"WHERE NOT file_name LIKE '%monthly_revenue.csv'").fetchall()
    heads = {f: (l[:-1] if l.endswith("\r") else l) for f, n, l in rows if n == 1}
    good = {}
    for f, n, line in rows:
        if n == 1 or f not in heads:
            continue
        text, head = (line[:-1] if line.endswith("\r") else line), heads[f]
        if text in ("", head) or text.count('"') % 2:
            continue
        raw = re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', text)
        if any('"' in r and not re.fullmatch(r'"(?:[^"]|"")*"', r, re.S) for r in raw):
            continue
        fields, names = next(csv.reader([text])), [h.lower() for h in next(csv.reader([head]))]
        if len(fields) != len(names):
            continue
        rec, ok = {}, True
        for c in names:
            i = names.index(c)
            v = None if raw[i] == "" else fields[i]
            if v is not None and c in ints and not re.fullmatch(r"-?[0-9]+", v):
                ok = False
            if v is not None and c in decs and not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", v):
                ok = False
            if v is not None and c in dates:
                try:
                    assert re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v)
                    dt.date.fromisoformat(v)
                except (AssertionError, ValueError):
                    ok = False
            rec[c] = v
        if ok:
            good[(f, n)] = rec
    return good


def _row_key(row):
    return tuple((x is None, str(x)) for x in row)


def _read_csv_folder(path):
    """Rows of every CSV file in a folder: empty field as None, quoted fields unquoted."""
    rows = []
    for name in sorted(os.listdir(path)):
        if not name.endswith(".csv"):
            continue
        with open(os.path.join(path, name), encoding="utf-8", newline="") as fh:
            data = fh.read()
        assert "\r\n" not in data
        for line in data.split("\n")[1:]:
            if line == "":
                continue
            raw = re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', line)
            rows.append(tuple(None if f == "" else (f[1:-1].replace('""', '"') if f.startswith('"') else f)
                              for f in raw))
    return rows


def test_clean_csv_round_trip(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    subs = tables.subscriptions(spark, folder)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    text = csv_export.write_clean_csv(subs, path)
    assert sorted(_read_csv_folder(path), key=_row_key) == sorted((tuple(r) for r in text.collect()), key=_row_key)
    assert text.count() == subs.count()
    sample = spark.createDataFrame([("100.00",), ("7.50",), ("0.00",), ("-3.10",)], "v string") \
        .select(F.col("v").cast("decimal(18,2)").alias("v"))
    assert [r.v for r in csv_export.as_text(sample).collect()] == ["100", "7.5", "0", "-3.1"]
