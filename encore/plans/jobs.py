"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

Input tables are Parquet under one base folder (``play_log``, ``song_records``,
``log_lines``, ``song_files``, ``event_paths``).  Jobs that write keep their
tables in a new folder under the cluster's shared folder
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import star
from encore.plans import audiences, catalog, estimates, etl, graphs, listening, merges, models, quality, sessions, subscriptions
from encore.plans.specs import (
    ALL_TABLES, ARTIST_TABLE, CATALOG, DISTINCT_EVENTS, SONG_TABLE, SONGPLAY_TABLE, STAGING_EVENTS_TABLE, STAGING_SONGS_TABLE, STAR_TABLES,
    TIME_TABLE, USER_STATE, USER_TABLE,
)
from encore.plans.warehouse import Warehouse
from encore.session import scratch_path
from encore.sources import json_staging as js
from encore.sources.tables import play_log, read_table, song_records, staged_events, stream_table
from encore.streaming import jobs as streams


def _log(spark, base):
    return play_log(spark, base)


def _facts(spark, base):
    return listening.facts(play_log(spark, base), song_records(spark, base))


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse in a new folder under the shared folder."""
    return Warehouse(spark, scratch_path(spark, label))


# -- star schema -----------------------------------------------------------------------

def _build_one(spark: SparkSession, base: str, spec, rows: DataFrame) -> DataFrame:
    wh = new_warehouse(spark, spec.name)
    wh.create(spec)
    wh.append(spec, rows)
    return wh.table(spec.name)


def build_songplays(spark: SparkSession, base: str) -> DataFrame:
    """Fact table from the staged log and catalog, written with surrogate keys."""
    rows = star.build_songplays(staged_events(spark, base), song_records(spark, base))
    return _build_one(spark, base, SONGPLAY_TABLE, rows)


def build_users(spark: SparkSession, base: str) -> DataFrame:
    """User dimension written to a new warehouse table and read back."""
    return _build_one(spark, base, USER_TABLE, star.build_users(staged_events(spark, base)))


def build_songs(spark: SparkSession, base: str) -> DataFrame:
    """Song dimension written to a new warehouse table and read back."""
    return _build_one(spark, base, SONG_TABLE, star.build_songs(song_records(spark, base)))


def build_artists(spark: SparkSession, base: str) -> DataFrame:
    """Artist dimension written to a new warehouse table and read back."""
    return _build_one(spark, base, ARTIST_TABLE, star.build_artists(song_records(spark, base)))


def build_time(spark: SparkSession, base: str) -> DataFrame:
    """Time dimension written to a new (empty) warehouse table and read back."""
    wh = new_warehouse(spark, TIME_TABLE.name)
    wh.create(TIME_TABLE)
    wh.append(TIME_TABLE, star.build_time(staged_events(spark, base), wh.table(TIME_TABLE.name)))
    return wh.table(TIME_TABLE.name)


def populated_warehouse(spark: SparkSession, base: str, label: str = "star") -> Warehouse:
    """Star tables filled once from the stored log and catalog."""
    wh = new_warehouse(spark, label)
    for spec in STAR_TABLES:
        wh.create(spec)
    etl.populate(wh, "initial", events=staged_events(spark, base), songs=song_records(spark, base))
    return wh


def star_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The five star tables of a warehouse, by name."""
    return {spec.name: wh.table(spec.name) for spec in STAR_TABLES}


def populate_star_schema(spark: SparkSession, base: str) -> DataFrame:
    """Fill the five star tables from already-staged events and songs; rows per table."""
    wh = populated_warehouse(spark, base)
    return wh.row_counts(STAR_TABLES)


def check_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Declared primary-key values held by several rows in freshly built star tables."""
    return quality.check_duplicate_keys(star_tables(populated_warehouse(spark, base)))


def load_report(spark: SparkSession, base: str) -> DataFrame:
    """Post-load checks over freshly built star tables."""
    return quality.load_report(star_tables(populated_warehouse(spark, base)))


def orphan_fact_rows(spark: SparkSession, base: str) -> DataFrame:
    """Facts whose user, song, artist or time is missing from its dimension."""
    return quality.orphan_fact_rows(star_tables(populated_warehouse(spark, base)))


def songplays_wide_view(spark: SparkSession, base: str) -> DataFrame:
    """Each fact joined to its user, song, artist and time rows."""
    return quality.songplays_wide_view(star_tables(populated_warehouse(spark, base)))


# -- staging -----------------------------------------------------------------------------

def _path_rows(spark, base):
    return js.load_event_paths(read_table(spark, base, "event_paths"))


def stage_event_log(spark: SparkSession, base: str) -> DataFrame:
    """Stage raw log lines through the path list; returns the staged rows."""
    wh = new_warehouse(spark, "stage-events")
    etl.ensure_tables(wh)
    etl.stage_events(wh, read_table(spark, base, "log_lines"), _path_rows(spark, base), "events")
    return wh.table("staging_events_table")


def quarantine_bad_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw log lines the event staging rejects, with the reason."""
    parsed = js.parse_event_lines(read_table(spark, base, "log_lines"), _path_rows(spark, base))
    return js.bad_lines(parsed)


def log_key_drift(spark: SparkSession, base: str) -> DataFrame:
    """Keys and value types of the raw log lines, and lines that lack a key the path list names."""
    return js.log_key_drift(read_table(spark, base, "log_lines"), _path_rows(spark, base))


def stage_song_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Raw song files staged by key name; returns the staged rows."""
    wh = new_warehouse(spark, "stage-songs")
    etl.ensure_tables(wh)
    etl.stage_songs(wh, read_table(spark, base, "song_files"), "songs")
    return wh.table("staging_songs_table")


def quarantine_bad_song_files(spark: SparkSession, base: str) -> DataFrame:
    """Raw song files the catalog staging rejects, with the reason."""
    return js.bad_files(js.parse_song_files(read_table(spark, base, "song_files")))


def run_etl(spark: SparkSession, base: str) -> DataFrame:
    """Reset an empty warehouse, stage raw input, fill the star schema; rows per table."""
    wh = new_warehouse(spark, "etl")
    etl.reset_warehouse(wh)
    return etl.run_etl(wh, read_table(spark, base, "log_lines"), _path_rows(spark, base),
                       read_table(spark, base, "song_files"))


def restart_etl_after_stop(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole job, stopping it twice part way, and resume until it finishes."""
    wh = new_warehouse(spark, "etl-restart")
    etl.reset_warehouse(wh)
    lines, files, paths = (read_table(spark, base, "log_lines"), read_table(spark, base, "song_files"),
                           _path_rows(spark, base))

    def stop_at(step):
        def hook(done):
            if done == step:
                raise etl.Stopped(step)
        return hook

    for hook in (stop_at("staging_songs_table"), stop_at("user_table"), None):
        try:
            return etl.run_etl(wh, lines, paths, files, run_id="nightly", progress=hook)
        except etl.Stopped:
            continue
    raise AssertionError("unreachable")


def load_new_log_files(spark: SparkSession, base: str) -> DataFrame:
    """Staging by file: only log files that no earlier run staged are loaded; lines staged and rejected per file."""
    wh = new_warehouse(spark, "incremental")
    lines, paths = read_table(spark, base, "log_lines"), _path_rows(spark, base)
    return etl.load_new_log_files(wh, lines, paths)


def load_bulk_event_file(spark: SparkSession, uri: str, path_rows) -> DataFrame:
    """Stage the event log from one file too large for any one worker; returns the staged rows."""
    wh = new_warehouse(spark, "bulk-events")
    etl.stage_bulk_file(wh, uri, path_rows, "bulk")
    return wh.table("staging_events_table")


def filled_warehouse(spark: SparkSession, base: str, label: str) -> Warehouse:
    """Staging tables that hold the stored log and catalog, and star tables still to be built from them."""
    wh = new_warehouse(spark, label)
    etl.ensure_tables(wh)
    wh.append(STAGING_EVENTS_TABLE, star.as_staging_rows(play_log(spark, base)), "initial")
    wh.append(STAGING_SONGS_TABLE, song_records(spark, base), "initial")
    return wh


def nightly_warehouse_load(spark: SparkSession, base: str) -> DataFrame:
    """Bring a filled warehouse up to date with new log and song files; rows before and rows added per table."""
    wh = filled_warehouse(spark, base, "nightly")
    etl.populate(wh, "initial")
    return etl.nightly_load(wh, read_table(spark, base, "log_lines"), _path_rows(spark, base),
                            read_table(spark, base, "song_files"), "night")


def erase_listeners(spark: SparkSession, base: str) -> DataFrame:
    """Erase listeners who left the service from every table that names them; rows erased and left per table."""
    wh = filled_warehouse(spark, base, "erase")
    try:
        etl.populate(wh, "initial")
    except PySparkException as error:
        # What was not filled holds nobody; the request is carried out on the rest.
        if "NULL in required column" not in str(error):
            raise
    return etl.erase_listeners(wh)


def rebuild_and_verify_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Drop, re-create and load all tables from raw files, then profile every column in SQL."""
    return _rebuild_and_verify(new_warehouse(spark, "rebuild"), base)


def _rebuild_and_verify(wh: Warehouse, base: str) -> DataFrame:
    spark = wh.spark
    etl.reset_warehouse(wh)
    etl.run_etl(wh, read_table(spark, base, "log_lines"), _path_rows(spark, base), read_table(spark, base, "song_files"))
    wh.register_views(ALL_TABLES)
    return quality.table_profile(spark, [spec.name for spec in ALL_TABLES])


# -- listening analytics -------------------------------------------------------------------

def plays_per_hour_of_day(spark, base):
    """Plays and distinct listeners per hour of day (0-23) of the play's second."""
    return listening.plays_per_hour_of_day(_log(spark, base))


def plays_per_weekday(spark, base):
    """Plays per weekday (0 Sunday to 6 Saturday) and each weekday's share of all plays."""
    return listening.plays_per_weekday(_log(spark, base))


def daily_active_users(spark, base):
    """Per UTC day: listeners with any action, listeners who played, and plays."""
    return listening.daily_active_users(_log(spark, base))


def plays_by_level_per_day(spark, base):
    """Per UTC day and level as written: plays and distinct listeners."""
    return listening.plays_by_level_per_day(_log(spark, base))


def new_users_per_day(spark, base):
    """Listeners per UTC day of their first logged action."""
    return listening.new_users_per_day(_log(spark, base))


def weekly_cohort_retention(spark, base):
    """Per cohort (Monday of the week of first play) and week offset: active listeners and cohort size."""
    return listening.weekly_cohort_retention(_log(spark, base))


def error_rate_per_hour(spark, base):
    """Per clock hour with traffic: requests, 404 responses and their rate."""
    return listening.error_rate_per_hour(_log(spark, base))


def guest_traffic_per_day(spark, base):
    """Rows of logged-out and guest visitors per UTC day, auth and page."""
    return listening.guest_traffic_per_day(_log(spark, base))


def user_agent_platforms(spark, base):
    """Plays and distinct listeners per client platform parsed from the browser string."""
    return listening.user_agent_platforms(_log(spark, base))


def engagement_by_level(spark, base):
    """Per level: sessions, plays, adverts, errors and plays per session of listeners with an id."""
    return listening.engagement_by_level(_log(spark, base))


def churned_users(spark, base):
    """Listeners who confirmed cancellation: when, their level then, plays before and active days."""
    return listening.churned_users(_log(spark, base))


def upgrade_funnel(spark, base):
    """Sessions that viewed the upgrade page, those that then submitted an upgrade, and the rate."""
    return listening.upgrade_funnel(_log(spark, base))


def user_listening_summary(spark, base):
    """Per listener: plays, distinct tracks, listening seconds, sessions, first and last play."""
    return listening.user_listening_summary(_log(spark, base))


def listening_time_per_user_day(spark, base):
    """Per listener and UTC day: plays and listening seconds."""
    return listening.listening_time_per_user_day(_log(spark, base))


def repeat_listens(spark, base):
    """(listener, artist, song) played at least ``min_plays`` times, with the count."""
    return listening.repeat_listens(_log(spark, base))


def top_songs(spark, base):
    """The ``n`` songs with the most fact rows (ties by songId), ranked from 1."""
    return listening.top_songs(_facts(spark, base))


def top_artists(spark, base):
    """The ``n`` artists with the most fact rows (ties by artistId), with distinct listeners, ranked from 1."""
    return listening.top_artists(_facts(spark, base))


def top_songs_per_user(spark, base):
    """Each listener's ``n`` most played songs by fact rows (ties by songId), ranked from 1."""
    return listening.top_songs_per_user(_facts(spark, base))


def plays_per_release_year(spark, base):
    """Facts and distinct songs per release year of the matched catalog record (0 is unknown)."""
    return listening.plays_per_release_year(_log(spark, base), song_records(spark, base))


def artist_location_plays(spark, base):
    """Per non-empty artist location: artists, facts and distinct listeners of those facts."""
    return listening.artist_location_plays(_facts(spark, base), song_records(spark, base))


def hourly_plays_rollup(spark, base):
    """Fact counts per (year, month, day, hour) rolled up to day, month, year and grand total."""
    return listening.hourly_plays_rollup(_facts(spark, base))


def match_rate_per_day(spark, base):
    """Per UTC day: plays by known listeners, those matching a catalog record, and the rate."""
    return listening.match_rate_per_day(_log(spark, base), song_records(spark, base))


def unmatched_plays(spark, base):
    """Tracks as written that match no catalog record: plays and distinct listeners."""
    return listening.unmatched_plays(_log(spark, base), song_records(spark, base))


def ambiguous_catalog_matches(spark, base):
    """(artist, title) pairs held by several song ids: ids, records and the plays they multiply."""
    return listening.ambiguous_catalog_matches(_log(spark, base), song_records(spark, base))


# -- sessions and sequences ------------------------------------------------------------------

def session_summary(spark, base):
    """Per logged session (userId, sessionId): first and last ts, length, actions and plays."""
    return sessions.session_summary(_log(spark, base))


def gap_sessions(spark, base):
    """Sessions derived from 30-minute inactivity gaps per listener."""
    return sessions.gap_sessions(_log(spark, base))


def page_transitions(spark, base):
    """Counts of each page followed directly by another within a session (copies counted once)."""
    return sessions.page_transitions(_log(spark, base))


def song_feedback(spark, base):
    """Plays, thumbs up and down and playlist adds per track, credited to the playing track."""
    return sessions.song_feedback(_log(spark, base))


def level_changes(spark, base):
    """Every change of a listener's level between consecutive rows, with its time and direction."""
    return sessions.level_changes(_log(spark, base))


def user_level_history(spark, base):
    """One row per listener and period of unchanged level, with validity bounds and a current flag."""
    return sessions.user_level_history(_log(spark, base))


def skip_rate_per_track(spark, base):
    """Per track: plays, skips within 30 seconds and the skip rate."""
    return sessions.skip_rate_per_track(_log(spark, base))


def session_length_histogram(spark, base):
    """Logged sessions bucketed by actions, with mean length."""
    return sessions.session_length_histogram(_log(spark, base))


def listener_reactivation(spark, base):
    """Listeners returning after 14 or more idle days, per week of return."""
    return sessions.listener_reactivation(_log(spark, base))


def concurrent_sessions_peak(spark, base):
    """Most sessions open at one millisecond on each UTC day, and when."""
    return sessions.concurrent_sessions_peak(_log(spark, base))


# -- subscriptions ---------------------------------------------------------------------------

def monthly_subscribers(spark, base):
    """Paying listeners at each month's start and end, and how many came and went."""
    return subscriptions.monthly_subscribers(_log(spark, base))


def monthly_artist_payouts(spark, base):
    """Each month's subscription money split among artists by what paying listeners played."""
    return subscriptions.monthly_artist_payouts(_log(spark, base), song_records(spark, base))


def reactivation_level_shift(spark, base):
    """Returns after 14 or more days of absence, with the level before and after."""
    return subscriptions.reactivation_level_shift(_log(spark, base))


def account_sharing(spark, base):
    """Listeners with several sessions playing at once."""
    return subscriptions.account_sharing(_log(spark, base))


# -- quality ---------------------------------------------------------------------------------

def dedupe_event_log(spark, base):
    """Each distinct log row once, with its number of copies."""
    return quality.dedupe_event_log(_log(spark, base))


def validate_staged_events(spark, base):
    """Rows breaking each staged-log rule, one row per rule."""
    return quality.validate_staged_events(_log(spark, base))


def artist_identity_conflicts(spark, base):
    """Artist names with several ids and ids with several names."""
    return quality.artist_identity_conflicts(song_records(spark, base))


# -- keeping tables current ------------------------------------------------------------------

BACKFILL_DAY = "2018-11-15"


def _staged_log_lines(spark, base):
    """Good events staged from the raw log lines (the new batch)."""
    parsed = js.parse_event_lines(read_table(spark, base, "log_lines"), _path_rows(spark, base))
    return js.good_events(parsed)


def replay_day_backfill(spark: SparkSession, base: str, day: str = BACKFILL_DAY) -> DataFrame:
    """Fill the fact table from the stored log, then rebuild ``day`` from the raw log; the facts of that day."""
    wh, songs = new_warehouse(spark, "replay"), song_records(spark, base)
    wh.create(SONGPLAY_TABLE)
    wh.append(SONGPLAY_TABLE, star.build_songplays(staged_events(spark, base), songs), "initial")
    etl.replay_day(wh, _staged_log_lines(spark, base), songs, day, f"replay-{day}")
    facts = wh.table(SONGPLAY_TABLE.name).where(F.to_date("startTime") == F.lit(day).cast("date"))
    return facts.select(*star.FACT_COLUMNS)


def upsert_users_latest_level(spark: SparkSession, base: str) -> DataFrame:
    """User table from the stored log, then the raw-log batch merged in."""
    wh = new_warehouse(spark, "user-state")
    wh.create(USER_STATE)
    wh.overwrite(USER_STATE, merges.user_state(staged_events(spark, base)))
    wh.overwrite(USER_STATE, merges.upsert_users(wh.table(USER_STATE.name), _staged_log_lines(spark, base)))
    return wh.table(USER_STATE.name)


def merge_song_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Stored catalog with newly delivered song files merged in."""
    wh = new_warehouse(spark, "catalog")
    wh.create(CATALOG)
    wh.overwrite(CATALOG, merges.best_existing_records(song_records(spark, base)))
    parsed = js.parse_song_files(read_table(spark, base, "song_files"))
    # Parsed once: the merge reads the delivered records for new rows and for the ids that they replace.
    delivered = parsed.where(F.col("reason").isNull()).drop("reason").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wh.overwrite(CATALOG, merges.merge_song_catalog(wh.table(CATALOG.name), delivered))
    finally:
        delivered.unpersist()
    return wh.table(CATALOG.name)


def incremental_time_load(spark: SparkSession, base: str) -> DataFrame:
    """Time dimension loaded from the stored log, then the unseen seconds of the raw batch."""
    wh = new_warehouse(spark, "time")
    wh.create(TIME_TABLE)
    wh.append(TIME_TABLE, star.build_time(staged_events(spark, base), wh.table(TIME_TABLE.name)))
    wh.append(TIME_TABLE, star.build_time(_staged_log_lines(spark, base), wh.table(TIME_TABLE.name)))
    return wh.table(TIME_TABLE.name)


def export_songplays_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Export facts partitioned by year and month; an earlier export is replaced."""
    path = scratch_path(spark, "songplays-export")
    merges.export_facts_by_month(_facts(spark, base), path)
    return merges.read_export_counts(spark, path)


def normalized_song_match(spark, base):
    """Facts matched with tolerant text comparison, flagged when exact."""
    return listening.normalized_song_match(_log(spark, base), song_records(spark, base))


# -- estimates -------------------------------------------------------------------------------

def approx_daily_listeners(spark, base):
    """Distinct listeners per UTC day within 5%, exact for small days."""
    return estimates.approx_daily_listeners(_log(spark, base))


def approx_session_length_quantiles(spark, base):
    """Median, 90th and 99th percentile of actions per session."""
    return estimates.approx_session_length_quantiles(_log(spark, base))


def approx_top_tracks(spark, base):
    """The twenty most played tracks with their play counts."""
    return estimates.approx_top_tracks(_log(spark, base))


def sampled_plays_per_day(spark, base):
    """Daily plays estimated from a 1% sample of plays."""
    return estimates.sampled_plays_per_day(_log(spark, base))


# -- streaming -------------------------------------------------------------------------------

def _streamed(spark: SparkSession, label: str, stream) -> Warehouse:
    """A new warehouse after ``stream``, a function of it, has read everything there is."""
    wh = new_warehouse(spark, label)
    streams.run_until_caught_up(stream(wh), f"{wh.root}/_checkpoint")
    return wh


def stream_stage_events(spark: SparkSession, base: str) -> DataFrame:
    """Stage raw log lines as a stream that resumes where it stopped."""
    lines, paths = stream_table(spark, base, "log_lines"), _path_rows(spark, base)
    return _streamed(spark, "stream-stage", lambda wh: streams.stage_events_stream(lines, paths, wh)).table("staging_events_table")


def stream_plays_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Plays and listeners per five-minute window, counted by a stream."""
    log = stream_table(spark, base, "play_log")
    return streams.plays_per_window_result(_streamed(spark, "stream-windows", lambda wh: streams.plays_per_window_stream(log, wh)))


def stream_gap_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Gap sessions per listener, kept up to date by a stream."""
    log = stream_table(spark, base, "play_log")
    return streams.gap_sessions_result(_streamed(spark, "stream-sessions", lambda wh: streams.gap_sessions_stream(log, wh)))


def stream_dedupe_events(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct log row emitted once by a stream."""
    log = stream_table(spark, base, "play_log")
    return _streamed(spark, "stream-dedupe", lambda wh: streams.dedupe_stream(log, wh)).table(DISTINCT_EVENTS.name)


def stream_songplays(spark: SparkSession, base: str) -> DataFrame:
    """Facts appended by a stream; keys distinct across micro-batches."""
    log, songs = stream_table(spark, base, "play_log"), song_records(spark, base)
    return _streamed(spark, "stream-facts", lambda wh: streams.songplays_stream(log, songs, wh)).table(SONGPLAY_TABLE.name)


def stream_user_upsert(spark: SparkSession, base: str) -> DataFrame:
    """One-row-per-listener table kept current by a stream."""
    log = stream_table(spark, base, "play_log")
    return streams.current_users(_streamed(spark, "stream-users", lambda wh: streams.user_upsert_stream(log, wh)))


def stream_error_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Minutes with at least 100 requests and more than 5% errors, from a stream."""
    log = stream_table(spark, base, "play_log")
    return streams.error_alerts_result(_streamed(spark, "stream-errors", lambda wh: streams.error_minutes_stream(log, wh)))


# -- graphs, catalog and models -----------------------------------------------------------------

def track_transition_rank(spark, base):
    """PageRank of tracks over the next-track graph of sessions."""
    return graphs.track_transition_rank(_log(spark, base))


def artist_coaudience_components(spark, base):
    """Artist communities linked by at least three shared listeners."""
    return graphs.artist_coaudience_components(_facts(spark, base))


def similar_artists(spark, base):
    """For every artist the ten whose listeners overlap most with theirs."""
    return audiences.similar_artists(_facts(spark, base))


def near_duplicate_titles(spark, base):
    """Song-id pairs of one artist whose titles are near copies."""
    return catalog.near_duplicate_titles(song_records(spark, base))


def churn_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Churn scores for all listeners; the model and its held-out AUC are saved."""
    return models.churn_prediction(_log(spark, base), scratch_path(spark, "churn-model"))


def upgrade_propensity(spark: SparkSession, base: str) -> DataFrame:
    """Upgrade probability of listeners whose latest level is free; the model is saved."""
    return models.upgrade_propensity(_log(spark, base), scratch_path(spark, "upgrade-model"))


def listener_segments(spark, base):
    """k-means behaviour segments of listeners."""
    return models.listener_segments(_log(spark, base))


def track_recommendations(spark, base):
    """Ten unplayed songs per listener from implicit-feedback ALS."""
    return models.track_recommendations(_facts(spark, base))


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "annotations", "DataFrame", "SparkSession", "PySparkException", "F", "star", "etl", "audiences", "listening", "quality", "sessions",
    "merges", "estimates", "subscriptions", "streams", "stream_table", "catalog", "graphs", "models",
    "Warehouse", "scratch_path", "js", "play_log", "read_table", "song_records", "staged_events"}]
