"""Every report with reference SQL returns the same rows as the SQL, on regular and odd tables."""

import pytest

from earshot.plans import charts, checks, repair, reports, sessions, versions

from .oracle import assert_same_rows, read_sql, sql_names

# Reports whose rows come in a defined order; the others are compared as multisets.
ORDERED = {"top_users", "first_listen_per_user", "top_days_per_user", "daily_active_users", "rolling_active_users",
           "top_tracks", "top_artists", "new_users_per_day", "user_listening_streaks", "hourly_listening_profile",
           "weekly_retention_cohorts", "late_listen_report", "source_listen_counts", "quarantine_error_summary",
           "track_first_heard", "user_listening_sessions", "weekly_track_chart"}


def job(name):
    for module in (reports, charts, checks, repair, sessions, versions):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sql_names())
def test_matches_sql(spark, sf_dir, name):
    assert_same_rows(job(name)(spark, sf_dir), sf_dir, read_sql(name), ordered=name in ORDERED)


@pytest.mark.parametrize("name", sql_names())
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    assert_same_rows(job(name)(spark, odd_dir), odd_dir, read_sql(name), ordered=name in ORDERED)


@pytest.mark.parametrize("max_tracks_per_user", [0, 5, 40])
def test_co_listened_pairs_with_heavy_users(spark, sf_dir, max_tracks_per_user):
    """Users above the pair limit go through dense block products; the result is unchanged."""
    got = reports.co_listened_track_pairs(spark, sf_dir, max_tracks_per_user=max_tracks_per_user)
    assert_same_rows(got, sf_dir, read_sql("co_listened_track_pairs"))
