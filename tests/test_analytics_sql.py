"""Each analytic query against its SQL statement of the same result, on small and odd tables."""

import pytest

from encore.operators import star
from encore.plans import listening as L
from encore.plans import merges as M
from encore.plans import quality as Q
from encore.plans import sessions as S
from encore.plans import subscriptions as B
from encore.sources.tables import play_log, song_records, staged_events

from helpers import assert_same, duck

LOG_ONLY = [
    (L.plays_per_hour_of_day, L.PLAYS_PER_HOUR_OF_DAY_SQL),
    (L.plays_per_weekday, L.PLAYS_PER_WEEKDAY_SQL),
    (L.daily_active_users, L.DAILY_ACTIVE_USERS_SQL),
    (L.plays_by_level_per_day, L.PLAYS_BY_LEVEL_PER_DAY_SQL),
    (L.new_users_per_day, L.NEW_USERS_PER_DAY_SQL),
    (L.weekly_cohort_retention, L.WEEKLY_COHORT_RETENTION_SQL),
    (L.error_rate_per_hour, L.ERROR_RATE_PER_HOUR_SQL),
    (L.guest_traffic_per_day, L.GUEST_TRAFFIC_PER_DAY_SQL),
    (L.user_agent_platforms, L.USER_AGENT_PLATFORMS_SQL),
    (L.engagement_by_level, L.ENGAGEMENT_BY_LEVEL_SQL),
    (L.churned_users, L.CHURNED_USERS_SQL),
    (L.upgrade_funnel, L.UPGRADE_FUNNEL_SQL),
    (L.user_listening_summary, L.USER_LISTENING_SUMMARY_SQL),
    (L.listening_time_per_user_day, L.LISTENING_TIME_PER_USER_DAY_SQL),
    (L.repeat_listens, L.REPEAT_LISTENS_SQL),
    (S.session_summary, S.SESSION_SUMMARY_SQL),
    (S.gap_sessions, S.GAP_SESSIONS_SQL),
    (S.page_transitions, S.PAGE_TRANSITIONS_SQL),
    (S.song_feedback, S.SONG_FEEDBACK_SQL),
    (S.level_changes, S.LEVEL_CHANGES_SQL),
    (S.user_level_history, S.USER_LEVEL_HISTORY_SQL),
    (S.skip_rate_per_track, S.SKIP_RATE_PER_TRACK_SQL),
    (S.concurrent_sessions_peak, S.CONCURRENT_SESSIONS_PEAK_SQL),
    (S.session_length_histogram, S.SESSION_LENGTH_HISTOGRAM_SQL),
    (S.listener_reactivation, S.LISTENER_REACTIVATION_SQL),
    (B.monthly_subscribers, B.MONTHLY_SUBSCRIBERS_SQL),
    (B.reactivation_level_shift, B.REACTIVATION_LEVEL_SHIFT_SQL),
    (B.account_sharing, B.ACCOUNT_SHARING_SQL),
    (Q.dedupe_event_log, Q.DEDUPE_EVENT_LOG_SQL),
    (Q.validate_staged_events, Q.VALIDATE_STAGED_EVENTS_SQL),
]

WITH_CATALOG = [
    (lambda log, songs: L.top_songs(L.facts(log, songs)), L.TOP_SONGS_SQL),
    (lambda log, songs: L.top_artists(L.facts(log, songs)), L.TOP_ARTISTS_SQL),
    (lambda log, songs: L.top_songs_per_user(L.facts(log, songs)), L.TOP_SONGS_PER_USER_SQL),
    (L.plays_per_release_year, L.PLAYS_PER_RELEASE_YEAR_SQL),
    (lambda log, songs: L.artist_location_plays(L.facts(log, songs), songs), L.ARTIST_LOCATION_PLAYS_SQL),
    (lambda log, songs: L.hourly_plays_rollup(L.facts(log, songs)), L.HOURLY_PLAYS_ROLLUP_SQL),
    (L.match_rate_per_day, L.MATCH_RATE_PER_DAY_SQL),
    (L.unmatched_plays, L.UNMATCHED_PLAYS_SQL),
    (L.ambiguous_catalog_matches, L.AMBIGUOUS_CATALOG_MATCHES_SQL),
    (B.monthly_artist_payouts, B.MONTHLY_ARTIST_PAYOUTS_SQL),
    (L.normalized_song_match, L.NORMALIZED_SONG_MATCH_SQL),
    (lambda log, songs: Q.artist_identity_conflicts(songs), Q.ARTIST_IDENTITY_CONFLICTS_SQL),
    (lambda log, songs: star.build_users(star.as_staged(log)), star.USER_DIMENSION_SQL),
    (lambda log, songs: star.build_songs(songs), star.SONG_DIMENSION_SQL),
    (lambda log, songs: star.build_artists(songs), star.ARTIST_DIMENSION_SQL),
    (lambda log, songs: star.build_time(star.as_staged(log)), star.TIME_DIMENSION_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("query,sql", LOG_ONLY, ids=[q.__name__ for q, _ in LOG_ONLY])
def test_log_queries(spark, base, query, sql):
    assert_same(query(play_log(spark, base)), duck(base), sql)


@pytest.mark.parametrize("query,sql", WITH_CATALOG, ids=[f"catalog{i}" for i in range(len(WITH_CATALOG))])
def test_catalog_queries(spark, base, query, sql):
    assert_same(query(play_log(spark, base), song_records(spark, base)), duck(base), sql)


def test_export_by_month(spark, base, tmp_root):
    facts = star.build_songplays(staged_events(spark, base), song_records(spark, base))
    M.export_facts_by_month(facts, f"{tmp_root}/export")
    M.export_facts_by_month(facts, f"{tmp_root}/export")
    assert_same(M.read_export_counts(spark, f"{tmp_root}/export"), duck(base), M.EXPORT_COUNTS_SQL)


def _star(spark, base):
    from pyspark.sql import functions as F
    events, songs = staged_events(spark, base), song_records(spark, base)
    return {
        "songplay_table": star.build_songplays(events, songs).withColumn("songplayId", F.monotonically_increasing_id()),
        "user_table": star.build_users(events),
        "song_table": star.build_songs(songs),
        "artist_table": star.build_artists(songs),
        "time_table": star.build_time(events),
    }


@pytest.mark.parametrize("report,sql", [
    (Q.check_duplicate_keys, Q.CHECK_DUPLICATE_KEYS_SQL),
    (Q.orphan_fact_rows, Q.ORPHAN_FACT_ROWS_SQL),
    (Q.load_report, Q.LOAD_REPORT_SQL),
    (Q.songplays_wide_view, Q.SONGPLAYS_WIDE_VIEW_SQL),
], ids=["duplicate_keys", "orphans", "load_report", "wide_view"])
def test_star_reports(spark, base, report, sql):
    assert_same(report(_star(spark, base)), duck(base), sql)


def test_top_tracks(spark, base):
    from encore.plans import estimates
    assert_same(estimates.approx_top_tracks(play_log(spark, base)), duck(base), estimates.APPROX_TOP_TRACKS_SQL)
