"""Plan properties: pushed filters, JVM-only reports, and results independent of the session time zone."""

import pytest

from earshot.plans import approx, checks, load_jobs, reports, sessions


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["top_users", "active_users_on_day", "first_listen_per_user", "top_days_per_user", "daily_active_users",
           "rolling_active_users", "total_listeners", "user_daily_listen_counts", "user_active_days",
           "user_trailing_max_daily_listens", "listens_with_tracks", "listens_per_user", "top_tracks", "top_artists",
           "listens_on_day", "new_users_per_day", "user_listening_streaks", "hourly_listening_profile",
           "weekly_retention_cohorts", "late_listen_report", "source_listen_counts", "user_track_play_counts",
           "track_first_heard", "unplayed_tracks"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, small_dir, name):
    plan = physical(getattr(reports, name)(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_day_filter_reaches_the_scan(spark, small_dir):
    plan = physical(reports.listens_on_day(spark, small_dir, "2026-03-02"))
    pushed = [part.split("]")[0] for part in plan.split("PushedFilters: ")[1:]]
    assert any("GreaterThanOrEqual(listened_at_ts" in p for p in pushed)


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = physical(reports.top_users(spark, small_dir))
    schemas = [part.split("]")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all("track_key" not in s and "listened_at:" not in s for s in schemas)


def test_health_report_reads_the_facts_twice(spark, small_dir):
    plan = physical(checks.warehouse_health_report(spark, small_dir)).split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 5
    assert sum("listen_log" in scan.split("]")[0] for scan in plan.split("Location: ")[1:]) == 2


@pytest.mark.parametrize("job", [reports.daily_active_users, reports.hourly_listening_profile,
                                 reports.late_listen_report, load_jobs.staged_listens, approx.approx_daily_active_users,
                                 sessions.user_listening_sessions, checks.check_listen_id_consistency])
def test_results_do_not_depend_on_session_zone(spark, sf_dir, job):
    def rows():
        return sorted((tuple(r) for r in job(spark, sf_dir).collect()), key=repr)
    before = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
