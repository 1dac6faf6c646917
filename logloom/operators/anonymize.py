"""Pseudonymize user names in session lines, per machine.

Each machine numbers its session users ``user-0``, ``user-1``, ...: users
with a session start first, then users seen only in ``Started Session``
notices, each group in code-point order of the name.  In every session line
with a readable user, each occurrence of that name is replaced by its
pseudonym, so user ``sys`` also alters ``systemd`` and a name inside the
host is replaced too.  Names in other lines (``sshd``, ``sudo``, mail) stay
readable: this hides session users, it is not full anonymization.

The dictionary is a joinable table, never a driver-side map; only session
lines join it, the other lines bypass the join.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.matching import whole_token_occurrences
from logloom.operators.numbering import number_within
from logloom.operators.parse import PARSED_LINES_SQL, unique_lines, unique_long_lines
from logloom.session import fresh_dir
from logloom.sources.text import read_text_by_source, write_text_by_source

PREFIX = "user-"


def session_line_fields(lines: DataFrame) -> DataFrame:
    """Unique lines with ``source, line, user_name, is_session``."""
    return (unique_long_lines(lines, "source", "line", "user_name", "is_start", "is_started")
            .withColumn("is_session", F.col("is_start") | F.col("is_started")))


def session_user_order(lines: DataFrame) -> DataFrame:
    """Distinct session users per machine with ``has_start``."""
    return users_from_fields(unique_lines(lines, "source", "user_name", "is_start",
                                          "is_started")
                             .withColumn("is_session", F.col("is_start") | F.col("is_started")))


def users_from_fields(fields: DataFrame) -> DataFrame:
    """Distinct session users per machine with ``has_start``, from unique parsed lines."""
    return (fields.where(F.col("is_session") & F.col("user_name").isNotNull())
            .groupBy("source", "user_name")
            .agg(F.bool_or("is_start").alias("has_start")))


def pseudonym_map(lines: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """One row per (source, user_name) with its pseudonym, gap-free from ``user-0``."""
    return number_users(session_user_order(lines), prefix)


def number_users(users: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Pseudonyms for ``source, user_name, has_start`` rows in dictionary order."""
    numbered = number_within(users, "source", [F.desc("has_start"), F.asc("user_name")])
    return numbered.select("source", "user_name",
                           F.concat(F.lit(prefix), F.col("position").cast("string"))
                           .alias("pseudonym"))


def rewrite_session_lines(parsed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each session line's user by its pseudonym; other lines unchanged.

    ``parsed`` carries ``line_id, source, line, user_name, is_session``;
    ``mapping`` carries ``source, user_name, pseudonym``.  Lines without a
    readable user never enter the join (they would all share a NULL key).
    """
    named = F.col("is_session") & F.col("user_name").isNotNull()
    to_rewrite = (parsed.where(named)
                  .join(mapping, ["source", "user_name"], "left")
                  .select("line_id", "source",
                          F.when(F.col("pseudonym").isNotNull(),
                                 F.replace("line", "user_name", "pseudonym"))
                          .otherwise(F.col("line")).alias("line")))
    untouched = parsed.where(~named).select("line_id", "source", "line")
    return to_rewrite.unionByName(untouched)


def anonymize_lines(lines: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """Anonymized ``line_id, source, line``, one row per distinct line."""
    mapping = pseudonym_map(lines) if mapping is None else mapping
    return rewrite_session_lines(session_line_fields(lines), mapping)


def anonymization_audit(lines: DataFrame, anonymized: DataFrame | None = None) -> DataFrame:
    """Per machine: input lines, output lines, rewritten and unparsed session lines.

    ``anonymized`` is the output as read back; without it, output lines are
    those that a run would write.

    Unparsed session lines have no readable user; they pass through
    unchanged and may still hold a name.
    """
    if anonymized is None:  # counts need no text
        fields = (unique_lines(lines, "source", "user_name", "is_start", "is_started")
                  .withColumn("is_session", F.col("is_start") | F.col("is_started"))
                  .withColumn("line", F.lit("")))
        anonymized = rewrite_session_lines(fields, number_users(users_from_fields(fields)))
    else:
        fields = session_line_fields(lines)
    return audit_from_fields(fields, anonymized)


def audit_from_fields(fields: DataFrame, anonymized: DataFrame) -> DataFrame:
    """The audit of :func:`anonymization_audit` from unique parsed lines."""
    inputs = (fields.groupBy("source")
              .agg(F.count("*").alias("n_input"),
                   F.count_if(F.col("is_session") & F.col("user_name").isNotNull())
                   .cast("bigint").alias("n_rewritten"),
                   F.count_if(F.col("is_session") & F.col("user_name").isNull())
                   .cast("bigint").alias("n_unparsed")))
    outputs = anonymized.groupBy("source").agg(F.count("*").alias("n_output"))
    return (inputs.join(outputs, "source", "left")
            .select("source", "n_input",
                    F.coalesce("n_output", F.lit(0)).cast("bigint").alias("n_output"),
                    "n_rewritten", "n_unparsed"))


@dataclass
class AnonymizeResult:
    """What an anonymization run wrote and how it reconciles."""
    path: str
    mapping: DataFrame
    counts: DataFrame
    lines: DataFrame


class UnparsedSessionLines(RuntimeError):
    """Session lines without a readable user would be written unchanged."""


def anonymize_logs(lines: DataFrame, path: str, max_files: int = 4, force: bool = False,
                   mapping: DataFrame | None = None) -> AnonymizeResult:
    """Anonymize and write the logs as text, one folder per machine.

    Fails without writing if ``path`` exists, and refuses to write while
    session lines without a readable user exist (they may hold a name),
    unless ``force``.  The pseudonym map is returned with the per-machine
    counts and never stored with the logs, which may go to people who must
    not see the names.

    The unique parsed lines are checkpointed once to the shared folder; the
    dictionary, the check for unparsed lines, the rewrite and the counts all
    read that copy instead of scanning and de-duplicating the input again.
    Output lines are counted in the written files, not in the plan.
    """
    fields = session_line_fields(lines).checkpoint(eager=True)
    if mapping is None:
        mapping = number_users(users_from_fields(fields))
    mapping = mapping.checkpoint(eager=True)
    anonymized = rewrite_session_lines(fields, mapping)
    if not force:
        unparsed = (fields.where(F.col("is_session") & F.col("user_name").isNull())
                    .limit(1).count())
        if unparsed:
            raise UnparsedSessionLines(
                "session lines without a readable user exist; pass force=True to write")
    write_text_by_source(anonymized, path, max_files=max_files)
    counts = audit_from_fields(fields, read_text_by_source(lines.sparkSession, path))
    return AnonymizeResult(path=path, mapping=mapping, counts=counts, lines=anonymized)


# ------------------------------------------------ dictionary kept across runs

def pseudonym_number(prefix: str) -> str:
    """Pattern for the number of a pseudonym with this prefix."""
    return f"^{re.escape(prefix)}([0-9]+)$"


def merge_pseudonyms(lines: DataFrame, existing: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Existing pseudonyms plus numbers for this run's new session users.

    Existing (source, user_name) pairs keep their pseudonym (``is_new``
    false).  New users of a source are numbered after the largest existing
    number of that source, in the order of :func:`pseudonym_map`.
    """
    existing = existing.select("source", "user_name", "pseudonym").distinct()
    current = session_user_order(lines)
    new = current.join(existing, ["source", "user_name"], "left_anti")
    top = (existing.groupBy("source")
           .agg(F.max(F.regexp_extract("pseudonym", pseudonym_number(prefix), 1).try_cast("bigint"))
                .alias("top")))
    numbered = (number_within(new, "source", [F.desc("has_start"), F.asc("user_name")])
                .join(top, "source", "left")
                .select("source", "user_name",
                        F.concat(F.lit(prefix),
                                 (F.coalesce("top", F.lit(-1)) + F.col("position") + 1)
                                 .cast("string")).alias("pseudonym"),
                        F.lit(True).alias("is_new")))
    return existing.withColumn("is_new", F.lit(False)).unionByName(numbered)


def upsert_pseudonym_table(lines: DataFrame, path: str,
                           seed: DataFrame | None = None) -> DataFrame:
    """Add this run's new users to the stored dictionary at ``path``; return the merge.

    The first run copies ``seed`` (a kept dictionary) into ``path``.  Later
    runs only append new pairs, so no stored pseudonym ever changes and a
    rerun over the same lines appends nothing.
    """
    spark = lines.sparkSession
    try:
        stored = spark.read.parquet(path)
        first = False
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        if seed is None:
            stored = spark.createDataFrame(
                [], "source STRING, user_name STRING, pseudonym STRING, "
                    "assigned_at TIMESTAMP_NTZ")
        else:
            stored = seed
        first = True
    merged = merge_pseudonyms(lines, stored).checkpoint(eager=True)
    now = F.localtimestamp()
    if first:
        kept = (stored.select("source", "user_name", "pseudonym", "assigned_at")
                .dropDuplicates(["source", "user_name"]))
        kept.write.mode("errorifexists").parquet(path)
    new = merged.where("is_new").select("source", "user_name", "pseudonym",
                                        now.alias("assigned_at"))
    new.write.mode("append").parquet(path)
    return merged


def anonymize_logs_stable(lines: DataFrame, dictionary_path: str, out_path: str,
                          seed: DataFrame | None = None, max_files: int = 4) -> DataFrame:
    """Store the merged dictionary first, then anonymize with it and write the text.

    Pseudonyms come from the dictionary kept across runs, so a user keeps
    the same pseudonym in every run.  Returns the anonymized lines, which are
    stored as a table, too, so that reading them does not repeat the work.
    """
    merged = upsert_pseudonym_table(lines, dictionary_path, seed)
    mapping = merged.select("source", "user_name", "pseudonym")
    anonymized = anonymize_lines(lines, mapping)
    table = fresh_dir(lines.sparkSession, "anonymized_lines")
    anonymized.write.option("compression", "zstd").parquet(table)
    anonymized = lines.sparkSession.read.schema(anonymized.schema).parquet(table)
    write_text_by_source(anonymized, out_path, max_files=max_files)
    return anonymized


# ------------------------------------------------------------ re-identification

def reidentification_check(lines: DataFrame, anonymized: DataFrame | None = None,
                           mapping: DataFrame | None = None) -> DataFrame:
    """Real session user names still readable as whole tokens in the anonymized output.

    A name counts where it appears in a line of its own machine with neither
    a letter, digit, '.', '_' nor '-' right before or after it
    (case-sensitive).  Names are found by equi-joins on the lines' tokens,
    not by pairing every line with every name.
    """
    # one de-duplicated copy feeds the dictionary, the rewrite and the session flags
    fields = session_line_fields(lines).checkpoint(eager=True)
    mapping = number_users(users_from_fields(fields)) if mapping is None else mapping
    anonymized = rewrite_session_lines(fields, mapping) if anonymized is None else anonymized
    texts = anonymized.select("source", "line_id", F.col("line").alias("text"))
    names = mapping.select("source", F.col("user_name").alias("name"))
    hits = (whole_token_occurrences(texts, names)
            .join(fields.select("line_id", "is_session"), "line_id"))
    return (hits.groupBy("source", F.col("name").alias("user_name"))
            .agg(F.count("*").alias("n_lines"),
                 F.count_if("is_session").cast("bigint").alias("n_session_lines")))


# Reference SQL (DuckDB dialect), over the parsed lines of PARSED_LINES_SQL.
_PSEUDONYMS = """, users AS (
  SELECT source, user_name, bool_or(is_start) AS has_start FROM parsed
  WHERE (is_start OR is_started) AND user_name IS NOT NULL GROUP BY ALL
), pseudonyms AS (
  SELECT source, user_name,
         'user-' || CAST(row_number() OVER (PARTITION BY source
                                            ORDER BY has_start DESC, user_name) - 1 AS VARCHAR)
           AS pseudonym
  FROM users
)"""

PSEUDONYM_MAP_SQL = PARSED_LINES_SQL + _PSEUDONYMS + """
SELECT source, user_name, pseudonym FROM pseudonyms
"""

ANONYMIZE_LOGS_SQL = PARSED_LINES_SQL + _PSEUDONYMS + """
SELECT p.line_id, p.source,
       CASE WHEN (p.is_start OR p.is_started) AND m.pseudonym IS NOT NULL
            THEN replace(p.line, p.user_name, m.pseudonym) ELSE p.line END AS line
FROM parsed p LEFT JOIN pseudonyms m USING (source, user_name)
"""

ANONYMIZATION_AUDIT_SQL = PARSED_LINES_SQL + """
SELECT source, count(*) AS n_input, count(*) AS n_output,
       count(*) FILTER (WHERE (is_start OR is_started) AND user_name IS NOT NULL) AS n_rewritten,
       count(*) FILTER (WHERE (is_start OR is_started) AND user_name IS NULL) AS n_unparsed
FROM parsed GROUP BY source
"""

_MERGED = _PSEUDONYMS + """, existing AS (
  SELECT DISTINCT source, user_name, pseudonym FROM user_pseudonyms
), top AS (
  SELECT source, max(CAST(nullif(regexp_extract(pseudonym, '^user-([0-9]+)$', 1), '') AS BIGINT))
           AS top
  FROM existing GROUP BY source
), fresh AS (
  SELECT u.source, u.user_name,
         row_number() OVER (PARTITION BY u.source ORDER BY u.has_start DESC, u.user_name) AS j
  FROM users u ANTI JOIN existing e USING (source, user_name)
), merged AS (
  SELECT source, user_name, pseudonym, false AS is_new FROM existing
  UNION ALL
  SELECT f.source, f.user_name, 'user-' || CAST(coalesce(t.top, -1) + f.j AS VARCHAR), true
  FROM fresh f LEFT JOIN top t USING (source)
)"""

PSEUDONYM_MAP_MERGE_SQL = PARSED_LINES_SQL + _MERGED + """
SELECT source, user_name, pseudonym, is_new FROM merged
"""

ANONYMIZE_LOGS_STABLE_SQL = PARSED_LINES_SQL + _MERGED + """
SELECT p.line_id, p.source,
       CASE WHEN (p.is_start OR p.is_started) AND m.pseudonym IS NOT NULL
            THEN replace(p.line, p.user_name, m.pseudonym) ELSE p.line END AS line
FROM parsed p LEFT JOIN merged m USING (source, user_name)
"""

REIDENTIFICATION_CHECK_SQL = PARSED_LINES_SQL + _PSEUDONYMS + r"""
, out AS (
  SELECT p.line_id, p.source, p.is_start OR p.is_started AS is_session,
         CASE WHEN (p.is_start OR p.is_started) AND m.pseudonym IS NOT NULL
              THEN replace(p.line, p.user_name, m.pseudonym) ELSE p.line END AS line
  FROM parsed p LEFT JOIN pseudonyms m USING (source, user_name)
)
SELECT m.source, m.user_name, count(*) AS n_lines,
       count(*) FILTER (WHERE o.is_session) AS n_session_lines
FROM pseudonyms m JOIN out o ON o.source = m.source
 AND contains(o.line, m.user_name)
 AND regexp_matches(o.line, '(^|[^\p{L}\p{Nd}._-])' || regexp_escape(m.user_name)
                            || '($|[^\p{L}\p{Nd}._-])')
GROUP BY m.source, m.user_name
"""
