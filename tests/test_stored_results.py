"""Jobs that store many results: each stored table equals its own query, and each count its rows."""

import os
import tempfile
from collections import Counter

import pytest

from churnlens.functions.text import fold_key
from churnlens.operators.text import CATEGORY_COLUMNS
from churnlens.plans import jobs
from churnlens.sources import store, tables
from compare import rows_of_spark


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize(("job", "results"), [("export_reports", 18), ("data_quality_run", 26), ("validate_subscriptions", 20), ("validate_monthly_revenue", 3)])
def test_stored_results_equal_their_queries(spark, small_dir, job, results):
    root = tempfile.mkdtemp(prefix="out-")
    summary = getattr(jobs, job)(spark, small_dir, root).collect()
    assert len({name for name, _ in summary}) == len(summary) == results
    for name, rows in summary:
        stored, own = store.read_latest(spark, root, name), getattr(jobs, name)(spark, small_dir)
        assert stored.columns == own.columns and rows_of_spark(stored, own.columns) == rows_of_spark(own, own.columns), name
        assert stored.count() == rows, name


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_spelling_variants_of_values(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = tables.subscriptions(spark, folder).collect()
    want = []
    for c in CATEGORY_COLUMNS:
        counts = Counter(r[c] for r in rows if r[c] is not None)
        keys = Counter(map(fold_key, counts))
        want += [(c, fold_key(v), v, n) for v, n in counts.items() if keys[fold_key(v)] > 1]
    assert sorted(map(tuple, jobs.category_variants(spark, folder).collect())) == sorted(want)

    reasons = Counter(r.churn_reason for r in rows if r.churned == "Yes" and r.churn_reason is not None and fold_key(r.churn_reason))
    keys = {}
    for reason, n in reasons.items():
        keys.setdefault(fold_key(reason), []).append(n)
    got = jobs.normalized_churn_reasons(spark, folder).collect()
    assert {r.reason_key: (r.churned_customers, r.raw_variants) for r in got} == {k: (sum(n), len(n)) for k, n in keys.items()}
    assert all(abs(float(r.share_pct) - 100 * r.churned_customers / sum(reasons.values())) <= 0.00501 for r in got)
