"""Who did what with which access: commands given as another user, and how far a break-in could spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.parse import PARSED_LINES_SQL, unique_lines
from logloom.operators.sessions import start_lines
from logloom.operators.timelines import SESSIONS_SQL, session_durations

#: ``sudo: USER : ... COMMAND=...``, with or without a process id.
SUDO = r"(?s)^sudo(?:\[[0-9]+\])?: (.*?) : .*?COMMAND=(.*)$"
RUN_AS = r"(?s) ; USER=(.*?) ;"


def sudo_audit(lines: DataFrame, login_lines: DataFrame) -> DataFrame:
    """Every command given to sudo, with the sessions its user had open on that machine.

    ``n_open`` counts sessions that ended later, ``n_unclosed`` those whose
    end was never logged; without either, the command came without a login.
    All three session columns are null for a line without an event time.

    A closed session meets only commands of the days it was open on.
    Unclosed ones are running totals, as they would last for ever.
    """
    head = F.regexp_extract("message", r"(?s)^(sudo(?:\[[0-9]+\])?: .*? : .*?)COMMAND=", 1)
    run_as = F.regexp_substr(head, F.lit(RUN_AS))
    # only lines that can be commands are parsed; what is found is stored, as several steps read it
    possible = lines.where(F.col("line").contains("sudo") & F.col("line").contains("COMMAND="))
    commands = (unique_lines(possible, "source", "message", "event_ts").where(F.col("message").rlike(SUDO))
                .select("line_id", "source", "event_ts",
                        F.btrim(F.regexp_extract("message", SUDO, 1), F.lit(" ")).alias("user_name"),
                        F.substring(run_as, F.lit(9), F.length(run_as) - 10).alias("run_as"),
                        F.regexp_extract("message", SUDO, 2).alias("command")).checkpoint())
    key = ["source", "user_name"]
    moments = commands.where("event_ts IS NOT NULL").select(*key, "event_ts").distinct()
    sessions = (session_durations(lines, login_lines).select(*key, "started_at", "ended_at")
                .join(commands.select(*key).distinct(), key, "left_semi").checkpoint())

    by_day = sessions.where("ended_at > started_at").select(
        *key, "started_at", "ended_at", F.explode(F.sequence(F.to_date("started_at"), F.to_date("ended_at"))).alias("day"))
    closed = (moments.withColumn("day", F.to_date("event_ts")).join(by_day, [*key, "day"])
              .where("started_at <= event_ts AND ended_at > event_ts")
              .groupBy(*key, "event_ts").agg(F.count("*").alias("n_open"), F.max("started_at").alias("latest")))
    unclosed = (sessions.where("ended_at IS NULL").groupBy(*key, F.col("started_at").alias("event_ts"))
                .agg(F.count("*").alias("n"), F.max("started_at").alias("start")))
    so_far = Window.partitionBy(*key).orderBy("event_ts")
    running = (moments.withColumn("asked", F.lit(True)).unionByName(unclosed, allowMissingColumns=True)
               .withColumn("n_unclosed", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
               .withColumn("unclosed_start", F.max("start").over(so_far))
               .where("asked").select(*key, "event_ts", "n_unclosed", "unclosed_start"))
    return (commands.join(running, [*key, "event_ts"], "left").join(closed, [*key, "event_ts"], "left")
            .select("line_id", "source", "event_ts", "user_name", "run_as", "command",
                    F.when(F.col("event_ts").isNotNull(), F.coalesce("n_open", F.lit(0))).alias("n_open"), "n_unclosed",
                    F.greatest("latest", "unclosed_start").alias("session_started_at")))


def compromise_spread(lines: DataFrame, start: str, since: str | None = None) -> DataFrame:
    """Users and machines that an intruder on machine ``start`` could have reached, and when at the earliest.

    Whoever logs in on a machine in the intruder's hands is exposed from then
    on, and so is every machine that an exposed user logs in to.  ``since`` is
    when the machine was taken over (default: from the beginning).

    Each step follows all newly exposed names at once, so there are as many
    steps as the longest shortest chain has logins.  Steps are checkpointed.
    """
    logins = start_lines(lines, "event_ts").where("event_ts IS NOT NULL")
    if since is not None:
        logins = logins.where(F.col("event_ts") >= F.lit(since).cast("timestamp_ntz"))
    logins = (logins.groupBy("source", "user_name", "event_ts").agg(F.min("line_id").alias("line_id"))
              .select(F.struct("event_ts", "line_id").alias("login"), F.inline(F.array(
                  F.struct(F.lit("source").alias("by"), F.col("source").alias("via"),
                           F.lit("user").alias("kind"), F.col("user_name").alias("name")),
                  F.struct(F.lit("user").alias("by"), F.col("user_name").alias("via"),
                           F.lit("source").alias("kind"), F.col("source").alias("name"))))).checkpoint())

    def after(exposed: DataFrame) -> DataFrame:
        """Logins that an exposed user or machine takes part in from its exposure on."""
        names = exposed.select(F.col("kind").alias("by"), F.col("name").alias("via"), F.col("exposed_at").alias("_since"))
        return logins.join(names, ["by", "via"]).where(F.col("login.event_ts") >= F.col("_since"))

    first = F.min("login.event_ts").alias("exposed_at")
    exposed = (logins.where((F.col("by") == "source") & (F.col("via") == start))
               .groupBy(F.col("by").alias("kind"), F.col("via").alias("name")).agg(first).checkpoint())
    new = exposed
    while not new.isEmpty():
        reached = after(new).groupBy("kind", "name").agg(first)
        known = exposed.select("kind", "name", F.col("exposed_at").alias("_known"))
        new = (reached.join(known, ["kind", "name"], "left")
               .where("_known IS NULL OR exposed_at < _known").drop("_known").checkpoint())
        exposed = exposed.unionByName(new).groupBy("kind", "name").agg(F.min("exposed_at").alias("exposed_at")).checkpoint()

    # a login counts for both its sides, whichever of them was exposed
    login = after(exposed).select("login", F.inline(F.array(
        F.struct("kind", "name"), F.struct(F.col("by").alias("kind"), F.col("via").alias("name")))))
    return (login.groupBy("kind", "name").agg(F.min("login").alias("login"))
            .select("kind", "name", F.col("login.event_ts").alias("exposed_at"), F.col("login.line_id").alias("line_id")))


# Reference SQL (DuckDB dialect), over the parsed lines of PARSED_LINES_SQL.
SUDO_AUDIT_SQL = SESSIONS_SQL + r"""
, commands AS (
  SELECT line_id, source, event_ts, message,
         trim(regexp_extract(message, '(?s)^sudo(?:\[[0-9]+\])?: (.*?) : .*?COMMAND=', 1), ' ') AS user_name,
         regexp_extract(message, '(?s)^(sudo(?:\[[0-9]+\])?: .*? : .*?)COMMAND=', 1) AS head
  FROM parsed WHERE regexp_matches(message, '(?s)^sudo(?:\[[0-9]+\])?: .*? : .*?COMMAND='))
SELECT line_id, c.source, event_ts, c.user_name,
       CASE WHEN regexp_matches(head, '(?s) ; USER=.*? ;') THEN regexp_extract(head, '(?s) ; USER=(.*?) ;', 1) END,
       substr(message, length(head) + 9),
       CASE WHEN event_ts IS NOT NULL THEN count(*) FILTER (ended_at > event_ts) END,
       CASE WHEN event_ts IS NOT NULL THEN count(*) FILTER (started_at IS NOT NULL AND ended_at IS NULL) END,
       max(started_at) FILTER (ended_at IS NULL OR ended_at > event_ts)
FROM commands c LEFT JOIN sessions s ON s.source = c.source AND s.user_name = c.user_name AND s.started_at <= event_ts
GROUP BY line_id, c.source, event_ts, c.user_name, head, message
"""

COMPROMISE_LOGINS_SQL = PARSED_LINES_SQL + """
SELECT event_ts, line_id, source, user_name FROM parsed
WHERE is_start AND user_name IS NOT NULL AND event_ts IS NOT NULL ORDER BY event_ts
"""
