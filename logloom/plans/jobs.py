"""Runnable jobs: each reads the stored tables from a folder and runs one analysis.

Every job has the signature ``job(spark, base)`` where ``base`` is a folder
holding ``log_lines.parquet``, ``log_sources.parquet``, ``log_files.parquet``
and ``user_pseudonyms.parquet``.  Jobs that store tables write them under a
fresh folder inside the shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import (access, anonymize, approx, changes, compare, counts, errors, graph,
                               incidents, lines as sel, models, parse, quality, sessions, sharing, similarity,
                               timelines)
from logloom.plans import analyses, incremental
from logloom.session import fresh_dir
from logloom.sources import files as raw_files
from logloom.sources import tables
from logloom.sources.text import read_text_by_source, write_text_by_source
from logloom.streaming import core as stream_core
from logloom.streaming import queries as streams

# user name counted by the single-user session count: the deployment account
DEFAULT_USER = "deploy"
# machine whose break-in is traced: the one that all other machines are reached through
DEFAULT_ENTRY_MACHINE = "bastion-01"


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return tables.log_lines(spark, base)


def parse_logs(spark: SparkSession, base: str) -> DataFrame:
    """Parse all lines, store the table partitioned by source, and return it."""
    path = fresh_dir(spark, "parsed")
    return parse.store_by_source(parse.parse_logs(_lines(spark, base)), path)


def dedupe_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Store the delivered lines without redelivered copies and return the stored table."""
    path = fresh_dir(spark, "clean_lines")
    return parse.store_by_source(parse.dedupe_lines(_lines(spark, base)), path)


def line_counts(spark: SparkSession, base: str) -> DataFrame:
    return counts.line_counts(_lines(spark, base), tables.log_sources(spark, base))


def user_session_count(spark: SparkSession, base: str, name: str = DEFAULT_USER,
                       exact: bool = False) -> DataFrame:
    return counts.user_session_count(_lines(spark, base), name, exact,
                                     tables.log_sources(spark, base))


def error_counts(spark: SparkSession, base: str) -> DataFrame:
    return counts.error_counts(_lines(spark, base), tables.log_sources(spark, base))


def error_ratio_per_source(spark: SparkSession, base: str) -> DataFrame:
    return counts.error_ratio_per_source(_lines(spark, base), tables.log_sources(spark, base))


def error_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    return counts.error_counts_hourly(_lines(spark, base))


def daily_source_activity(spark: SparkSession, base: str) -> DataFrame:
    return counts.daily_source_activity(_lines(spark, base))


def process_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    return counts.process_tag_counts(_lines(spark, base))


def site_rollup(spark: SparkSession, base: str) -> DataFrame:
    return counts.site_rollup(_lines(spark, base), tables.log_sources(spark, base))


def session_start_lines(spark: SparkSession, base: str) -> DataFrame:
    return sel.session_start_lines(_lines(spark, base))


def session_lines(spark: SparkSession, base: str) -> DataFrame:
    return sel.session_lines(_lines(spark, base))


def non_session_lines(spark: SparkSession, base: str) -> DataFrame:
    return sel.non_session_lines(_lines(spark, base))


def error_lines(spark: SparkSession, base: str, keyword: str = "error") -> DataFrame:
    return sel.keyword_lines(_lines(spark, base), keyword)


def session_users(spark: SparkSession, base: str) -> DataFrame:
    return sessions.session_users(_lines(spark, base))


def sessions_per_user(spark: SparkSession, base: str) -> DataFrame:
    return sessions.sessions_per_user(_lines(spark, base))


def top_session_users(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return sessions.top_session_users(_lines(spark, base), k)


def sessions_per_user_daily(spark: SparkSession, base: str) -> DataFrame:
    return sessions.sessions_per_user_daily(_lines(spark, base))


def user_first_last_session(spark: SparkSession, base: str) -> DataFrame:
    return sessions.user_first_last_session(_lines(spark, base))


def localhost_only_users(spark: SparkSession, base: str) -> DataFrame:
    return sessions.localhost_only_users(_lines(spark, base))


def user_case_collisions(spark: SparkSession, base: str) -> DataFrame:
    return sessions.user_case_collisions(_lines(spark, base))


def unmatched_sessions(spark: SparkSession, base: str) -> DataFrame:
    return sessions.unmatched_sessions(_lines(spark, base))


def top_error_messages(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return errors.top_error_messages(_lines(spark, base), k)


def top_error_messages_overall(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return errors.top_error_messages_overall(_lines(spark, base), k)


def top_error_templates(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return errors.top_error_templates(_lines(spark, base), k)


def users_on_all_sources(spark: SparkSession, base: str) -> DataFrame:
    return compare.users_on_all_sources(_lines(spark, base))


def users_on_one_source(spark: SparkSession, base: str) -> DataFrame:
    return compare.users_on_one_source(_lines(spark, base))


def shared_users(spark: SparkSession, base: str) -> DataFrame:
    return compare.shared_users(_lines(spark, base))


def session_hosts(spark: SparkSession, base: str) -> DataFrame:
    return compare.session_hosts(_lines(spark, base))


def user_host_pairs(spark: SparkSession, base: str) -> DataFrame:
    return compare.user_host_pairs(_lines(spark, base))


def host_user_counts(spark: SparkSession, base: str) -> DataFrame:
    return compare.host_user_counts(_lines(spark, base))


def user_reach(spark: SparkSession, base: str) -> DataFrame:
    return compare.user_reach(_lines(spark, base))


def pseudonym_map(spark: SparkSession, base: str) -> DataFrame:
    return anonymize.pseudonym_map(_lines(spark, base))


def anonymization_audit(spark: SparkSession, base: str) -> DataFrame:
    """Anonymize and write the logs, and reconcile the written files with the input."""
    return anonymize.anonymize_logs(_lines(spark, base), fresh_dir(spark, "anonymized"), force=True).counts


def anonymize_logs(spark: SparkSession, base: str, max_files: int = 4,
                   force: bool = True) -> DataFrame:
    """Anonymize, write one text folder per machine, and return the written lines.

    The stored tables hold session lines cut before their user, so the job
    writes with ``force``; those lines pass through unchanged and are counted
    in the run's audit.
    """
    result = anonymize.anonymize_logs(_lines(spark, base), fresh_dir(spark, "anonymized"),
                                      max_files=max_files, force=force)
    return result.lines


def anonymize_for_sharing(spark: SparkSession, base: str) -> DataFrame:
    """Rename users, hosts and machines in all lines, write the logs, and return the written lines."""
    return sharing.anonymize_for_sharing(_lines(spark, base), fresh_dir(spark, "shared_logs"),
                                         fresh_dir(spark, "real_names")).lines


def write_logs(spark: SparkSession, base: str, max_files: int = 4) -> DataFrame:
    """Write each distinct line as text, one folder per machine, and read it back."""
    path = fresh_dir(spark, "text_logs")
    clean = parse.dedupe_lines(_lines(spark, base)).select("line_id", "source", "line")
    write_text_by_source(clean, path, max_files=max_files)
    return read_text_by_source(spark, path)


def unparsed_line_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.unparsed_line_report(_lines(spark, base))


def redelivery_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.redelivery_report(_lines(spark, base))


def late_lines(spark: SparkSession, base: str, threshold_s: int = 3600) -> DataFrame:
    return quality.late_lines(_lines(spark, base), threshold_s)


def source_activity_span(spark: SparkSession, base: str) -> DataFrame:
    return quality.source_activity_span(_lines(spark, base))


def silent_sources(spark: SparkSession, base: str) -> DataFrame:
    return quality.silent_sources(_lines(spark, base), tables.log_sources(spark, base))


def host_mismatch_lines(spark: SparkSession, base: str) -> DataFrame:
    return quality.host_mismatch_lines(_lines(spark, base), tables.log_sources(spark, base))


def ingest_log_files(spark: SparkSession, base: str) -> DataFrame:
    """Decode every stored raw file once; store the line table and the quarantine list."""
    store, _ = raw_files.store_ingested(tables.log_files(spark, base), fresh_dir(spark, "ingest"))
    return raw_files.file_lines(spark.read.schema(raw_files.DECODED_SCHEMA).parquet(store))


def read_logs(spark: SparkSession, base: str) -> DataFrame:
    return raw_files.read_logs(tables.log_files(spark, base))


def ingest_file_report(spark: SparkSession, base: str) -> DataFrame:
    return raw_files.ingest_file_report(tables.log_files(spark, base))


def ingest_new_files(spark: SparkSession, base: str) -> DataFrame:
    """Ingest files not seen before into a stored line table."""
    state = fresh_dir(spark, "ingest_state")
    files = tables.log_files(spark, base)
    incremental.ingest_new_files(files, state)
    return incremental.ingested_lines(spark, state)


def daily_activity_upsert(spark: SparkSession, base: str, batch_days: int = 14) -> DataFrame:
    """Merge the delivered lines in arrival slices into a stored daily summary.

    Slices are ``batch_days`` of ``received_at``; lines without arrival time
    form the last slice.  Each slice is one merge, read with a range filter
    on ``received_at`` that reaches the Parquet scan; the stored summary
    after all merges is returned.
    """
    state = fresh_dir(spark, "daily_activity")
    lines = _lines(spark, base)
    span = lines.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"),
                     F.count_if(F.col("received_at").isNull()).alias("n_null")).first()
    if span["first"] is not None:
        step = dt.timedelta(days=batch_days)
        lower = dt.datetime.combine(span["first"].date(), dt.time())
        while lower <= span["last"]:
            upper = lower + step
            incremental.merge_daily_activity(
                lines.where((F.col("received_at") >= F.lit(lower).cast("timestamp_ntz"))
                            & (F.col("received_at") < F.lit(upper).cast("timestamp_ntz"))),
                state)
            lower = upper
    if span["n_null"]:
        incremental.merge_daily_activity(lines.where(F.col("received_at").isNull()), state)
    return incremental.daily_summary(spark, state)


def substring_session_counts(spark: SparkSession, base: str) -> DataFrame:
    return sessions.substring_session_counts(_lines(spark, base))


def pseudonym_map_merge(spark: SparkSession, base: str) -> DataFrame:
    """Upsert this run's users into a stored copy of the kept dictionary."""
    path = fresh_dir(spark, "pseudonyms")
    lines, seed = _lines(spark, base), tables.user_pseudonyms(spark, base)
    return anonymize.upsert_pseudonym_table(lines, path, seed)


def anonymize_logs_stable(spark: SparkSession, base: str, max_files: int = 4) -> DataFrame:
    """Anonymize with pseudonyms kept across runs and write one text folder per machine."""
    lines = _lines(spark, base)
    return anonymize.anonymize_logs_stable(
        lines, fresh_dir(spark, "pseudonyms"), fresh_dir(spark, "anonymized_stable"),
        seed=tables.user_pseudonyms(spark, base), max_files=max_files)


def reidentification_check(spark: SparkSession, base: str) -> DataFrame:
    return anonymize.reidentification_check(_lines(spark, base))


def approx_distinct_users(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_distinct_users(_lines(spark, base))


def approx_user_source_counts(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_user_source_counts(_lines(spark, base))


def approx_top_error_messages(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return approx.approx_top_error_messages(_lines(spark, base), k)


def approx_hourly_error_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_hourly_error_quantiles(_lines(spark, base))


def analysis_entry(spark: SparkSession, base: str, number: int | None = None,
                   machines: list[str] | None = None) -> DataFrame:
    """The report of one numbered analysis, or of all nine, over the machines given or all."""
    lines, registry = _lines(spark, base), tables.log_sources(spark, base)
    if number is None:
        return analyses.run_all(lines, registry, machines)
    return analyses.run_analysis(number, lines, registry, machines)


# ------------------------------------------------------------------ streams
# Each stream job reads the delivered-line table as a stream, runs until it
# has caught up, and returns the result read back from its sink.

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def _line_stream(spark: SparkSession, base: str) -> DataFrame:
    return _stream(spark, base, "log_line[s]")


def _stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    stream_core.use_rocksdb_state(spark)
    # as a pattern, the path may name one file or a folder of them
    return stream_core.line_stream(spark, tables.table_path(base, name))


def stream_parse_logs(spark: SparkSession, base: str) -> DataFrame:
    out, cp = _stream_dirs(spark, "stream_parse")
    streams.start_parse_logs(_line_stream(spark, base), out, cp)
    return streams.read_table(spark, out, parse.PARSED_COLUMNS)


def stream_late_lines(spark: SparkSession, base: str) -> DataFrame:
    out, cp = _stream_dirs(spark, "stream_late")
    streams.start_late_lines(_line_stream(spark, base), out, cp)
    return streams.read_table(spark, out, ["line_id", "source", "event_ts", "received_at", "delay_s"])


def stream_dedupe_sink(spark: SparkSession, base: str) -> DataFrame:
    out, cp = _stream_dirs(spark, "stream_clean")
    streams.start_dedupe_sink(_line_stream(spark, base), out, cp)
    return streams.read_table(spark, out, ["line_id", "source", "path", "line", "received_at"])


def stream_line_counts(spark: SparkSession, base: str) -> DataFrame:
    out, cp = _stream_dirs(spark, "stream_line_counts")
    streams.start_line_counts(_line_stream(spark, base), out, cp)
    return streams.read_line_counts(spark, out)


def stream_sessions_per_user(spark: SparkSession, base: str) -> DataFrame:
    out, cp = _stream_dirs(spark, "stream_sessions")
    streams.start_sessions_per_user(_line_stream(spark, base), out, cp)
    return streams.read_sessions_per_user(spark, out)


def stream_first_sessions(spark: SparkSession, base: str) -> DataFrame:
    out, cp = _stream_dirs(spark, "stream_first_sessions")
    streams.start_first_sessions(_line_stream(spark, base), out, cp)
    return streams.read_first_sessions(spark, out)


def stream_shared_users(spark: SparkSession, base: str) -> DataFrame:
    out, cp = _stream_dirs(spark, "stream_shared_users")
    streams.start_shared_users(_line_stream(spark, base), out, cp)
    return streams.read_shared_users(spark, out)


def stream_open_sessions(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Sessions open after all lines; a later run on the same ``folder`` goes on from its state."""
    folder = folder or fresh_dir(spark, "open_sessions")
    streams.start_open_sessions(_line_stream(spark, base), _stream(spark, base, "logind_line[s]"), folder)
    return streams.read_open_sessions(spark, folder)


def stream_error_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    out, cp = _stream_dirs(spark, "stream_errors_hourly")
    streams.start_error_counts_hourly(_line_stream(spark, base), out, cp)
    return streams.read_error_counts_hourly(spark, out)


def stream_error_bursts(spark: SparkSession, base: str, threshold: int = 20) -> DataFrame:
    out, cp = _stream_dirs(spark, "stream_error_bursts")
    streams.start_error_bursts(_line_stream(spark, base), out, cp, threshold)
    return streams.read_error_bursts(spark, out)


def stream_top_error_messages_daily(spark: SparkSession, base: str) -> DataFrame:
    out, cp = _stream_dirs(spark, "stream_top_errors")
    streams.start_top_error_messages_daily(_line_stream(spark, base), out, cp)
    return streams.read_top_error_messages_daily(spark, out)


def stream_anonymize_logs(spark: SparkSession, base: str) -> DataFrame:
    """Anonymize the line stream, seeding the growing dictionary with the kept one."""
    root = fresh_dir(spark, "stream_anonymize")
    seed = (tables.user_pseudonyms(spark, base)
            .select("source", "user_name", "pseudonym", "assigned_at")
            .dropDuplicates(["source", "user_name"]))
    seed.write.parquet(f"{root}/dictionary")
    streams.start_anonymize_logs(_line_stream(spark, base), f"{root}/dictionary",
                                 f"{root}/out", f"{root}/checkpoint")
    return streams.read_anonymized(spark, f"{root}/out")


def error_template_mining(spark: SparkSession, base: str) -> DataFrame:
    return models.error_template_mining(_lines(spark, base))


def error_rate_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return models.error_rate_anomalies(_lines(spark, base))


def login_time_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return models.login_time_anomalies(_lines(spark, base))


def error_count_forecast(spark: SparkSession, base: str) -> DataFrame:
    return models.error_count_forecast(_lines(spark, base))


def source_similarity_top(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The machines most similar to each machine by their session users."""
    return similarity.source_similarity_top(_lines(spark, base), k)


def user_host_components(spark: SparkSession, base: str) -> DataFrame:
    return graph.user_host_components(_lines(spark, base))


def keyword_top_messages(spark: SparkSession, base: str) -> DataFrame:
    return errors.keyword_top_messages(_lines(spark, base))


def silent_periods(spark: SparkSession, base: str) -> DataFrame:
    return timelines.silent_periods(_lines(spark, base))


def user_machine_hops(spark: SparkSession, base: str) -> DataFrame:
    return timelines.user_machine_hops(_lines(spark, base))


def session_durations(spark: SparkSession, base: str) -> DataFrame:
    return timelines.session_durations(_lines(spark, base), tables.logind_lines(spark, base))


def user_error_exposure(spark: SparkSession, base: str) -> DataFrame:
    return timelines.user_error_exposure(_lines(spark, base), tables.logind_lines(spark, base))


def sudo_audit(spark: SparkSession, base: str) -> DataFrame:
    return access.sudo_audit(_lines(spark, base), tables.logind_lines(spark, base))


def compromise_spread(spark: SparkSession, base: str, start: str = DEFAULT_ENTRY_MACHINE,
                      since: str | None = None) -> DataFrame:
    return access.compromise_spread(_lines(spark, base), start, since)


def error_incidents(spark: SparkSession, base: str, gap_s: int = 120, min_errors: int = 20) -> DataFrame:
    return incidents.error_incidents(_lines(spark, base), gap_s, min_errors)


def burst_precursors(spark: SparkSession, base: str) -> DataFrame:
    return incidents.burst_precursors(_lines(spark, base))


def message_changes(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    return changes.message_changes(_lines(spark, base), days)
