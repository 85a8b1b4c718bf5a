"""Sketch-based estimates and samples stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.comparing import run_sql
from tests.folders import run_on_all_datasets
from tests.frames import rows
from tidyvault.plans.backups.changes import estimate_change
from tidyvault.plans.backups.queries import estimate_differential_size
from tidyvault.plans.monitoring.queries import approx_backup_duration_quantiles
from tidyvault.plans.quality import queries as quality
from tidyvault.plans.quality.sketches import frequent_values
from tidyvault.sql import build_query_sql, prepend_ctes

DISTINCT_CONTACTS_SQL = prepend_ctes("""
-- uses: stage_customers
SELECT ['day', 'month', 'total'][n], [day, date_trunc('month', day)::DATE, NULL][n],
       count(*), count(DISTINCT s.email), count(DISTINCT nullif(s.phone, ''))
FROM stage_customers s
JOIN (SELECT raw_id, created_at::DATE AS day FROM raw_customers) USING (raw_id), range(1, 4) r(n)
WHERE day IS NOT NULL
GROUP BY 1, 2
""")

DURATIONS_SQL = """
SELECT database_name, backup_type, list((epoch_us(finished_at) - epoch_us(started_at)) / 1e6)
FROM backup_log WHERE status = 'SUCCEEDED' AND finished_at >= started_at GROUP BY ALL
"""


@run_on_all_datasets
def test_distinct_contacts_are_within_three_percent(spark, data_dir):
    exact_counts = {
        row[:2]: row[2:] for row in run_sql(data_dir, DISTINCT_CONTACTS_SQL)
    }
    actual = rows(quality.approx_distinct_contacts(spark, data_dir))
    assert len(actual) == len(exact_counts)
    for grain, period_start, row_count, *estimates in actual:
        assert row_count == exact_counts[grain, period_start][0]
        for estimate, exact_count in zip(
            estimates, exact_counts[grain, period_start][1:]
        ):
            assert abs(estimate - exact_count) <= max(3, 0.03 * exact_count)


@run_on_all_datasets
def test_frequent_values_include_all_heavy_hitters_and_no_rare_values(spark, data_dir):
    staged = run_sql(data_dir, build_query_sql("stage_customers"))
    counts = Counter(
        (column, str(value))
        for row in staged
        for column, value in zip(("email", "phone", "birth_date"), row[3:6])
        if value
    )
    estimates = {
        row[:2]: row[2]
        for row in rows(quality.frequent_contact_values(spark, data_dir))
    }
    assert {key for key, count in counts.items() if count >= 0.01 * len(staged)} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert counts[key] >= 0.005 * len(staged) >= abs(estimate - counts[key])


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    value_col = (
        F.when(id_col % 100 == 0, "common")
        .when(id_col % 250 == 1, "rare")
        .when(id_col % 3 > 0, id_col.cast("string"))
    )
    [(_, value, count)] = rows(
        frequent_values(spark.range(300_000), {"v": value_col}, 0.0075)
    )
    assert value == "common" and abs(count - 3_000) <= 300


@run_on_all_datasets
def test_duration_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    groups = {
        (database, backup_type): sorted(seconds)
        for database, backup_type, seconds in run_sql(data_dir, DURATIONS_SQL)
    }
    actual = rows(approx_backup_duration_quantiles(spark, data_dir))
    assert len(actual) == len(groups)
    for database, backup_type, count, *estimates, max_duration in actual:
        durations = groups[database, backup_type]
        assert (count, max_duration) == (len(durations), durations[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            low = math.floor((quantile - 0.01) * count)
            high = math.ceil((quantile + 0.01) * count)
            assert (
                durations[max(low, 1) - 1]
                <= estimate
                <= durations[min(high, count) - 1]
            )


@run_on_all_datasets
def test_estimated_change_ratio_is_close_to_exact_ratio(spark, data_dir):
    states = defaultdict(list)
    for state_no, *row in run_sql(data_dir, "SELECT * FROM customer_states"):
        states[state_no].append(tuple(row))
    actual = rows(estimate_differential_size(spark, data_dir))
    assert sorted(row[:2] for row in actual) == [(n, len(states[n])) for n in (2, 3)]
    for state_no, _, change_ratio in actual:
        base = set(states[1])
        current = set(states[state_no])
        assert (
            abs(change_ratio - len(base ^ current) / max(len(base | current), 1))
            <= 0.01
        )


def test_change_ratio_stays_accurate_beyond_sketch_capacity(spark):
    base = spark.range(300_000)
    assert rows(estimate_change(base, base.union(base).repartition(3))) == [
        (600_000, 0.0)
    ]
    assert rows(estimate_change(base, spark.range(0))) == [(0, 1.0)]
    [(_, change_ratio)] = rows(estimate_change(base, spark.range(100_000, 400_000)))
    assert abs(change_ratio - 0.5) <= 0.015


@run_on_all_datasets
def test_reject_sample_is_stratified_unmodified_and_unbiased(spark, data_dir):
    rejects_by_reason = defaultdict(list)
    for raw_id, *fields, reason in sorted(
        run_sql(data_dir, build_query_sql("rejected_originals"))
    ):
        rejects_by_reason[reason].append((raw_id, reason, *fields))
    sample = rows(quality.reject_review_sample(spark, data_dir))

    assert len(sample) == sum(
        min(len(group), 100) for group in rejects_by_reason.values()
    )
    for group in rejects_by_reason.values():
        assert len(set(sample) & set(group)) == min(len(group), 100)
        if len(group) >= 200:
            assert 25 <= len(set(sample) & set(group[: len(group) // 2])) <= 75
