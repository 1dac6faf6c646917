"""Error bursts: which machines they hit together, and what tends to come before them.

A burst is a run of a machine's error lines with only short pauses between
them.  Runs are found day by day and then across days, so that a machine with
very many errors is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions import parsing as P
from logloom.operators.parse import PARSED_LINES_SQL, parse, unique_lines
from logloom.operators.timelines import seconds_between


def running_max(rows: DataFrame, value: Column | str, name: str, key: str, at: str, before: bool = False) -> DataFrame:
    """``rows`` with ``name``: the largest ``value`` up to the time ``at``, among rows of equal ``key``.

    With ``before``, only rows sorted before the row itself count.
    """
    rows = rows.withColumn("_value", F.col(value) if isinstance(value, str) else value).withColumn("_day", F.to_date(at))
    in_day = Window.partitionBy(key, "_day").orderBy(at)
    in_day = (in_day.rowsBetween(Window.unboundedPreceding, -1) if before
              else in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy(key, "_day").agg(F.max("_value").alias("_last"))
               .select(key, "_day", F.max("_last").over(days).alias("_earlier")))
    return (rows.withColumn(name, F.max("_value").over(in_day)).join(earlier, [key, "_day"])
            .withColumn(name, F.greatest(name, "_earlier")).drop("_value", "_day", "_earlier"))


def chained(rows: DataFrame, name: str, key: str, start: str, end: str, gap_s: int) -> DataFrame:
    """``rows`` with ``name``: when the chain of periods began that each period belongs to.

    A period joins the chain before it if it starts at most ``gap_s`` seconds
    after the latest end so far, among periods of equal ``key``.
    """
    rows = running_max(rows, end, "_reach", key, start, before=True)
    first = F.when(F.col("_reach").isNull() | (seconds_between("_reach", start) > gap_s), F.col(start))
    return running_max(rows, first, name, key, start).drop("_reach")


def error_bursts(lines: DataFrame, gap_s: int = 120, min_errors: int = 20) -> DataFrame:
    """Each burst's errors by template: ``source, started_at, ended_at, n_errors, template, n``.

    A burst has at least ``min_errors`` errors and no pause of over ``gap_s``
    seconds; ``n_errors`` counts all of them, ``n`` those of the template.
    Errors without an event time are in no burst.
    """
    moments = (unique_lines(lines, "source", "message", "is_error", "event_ts")
               .where("is_error AND event_ts IS NOT NULL")
               .groupBy("source", "event_ts", P.mask_digits("message").alias("template"))
               .agg(F.count("*").alias("n")))
    whole = Window.partitionBy("source", "started_at")
    return (chained(moments, "started_at", "source", "event_ts", "event_ts", gap_s)
            .groupBy("source", "started_at", "template").agg(F.max("event_ts").alias("_last"), F.sum("n").alias("n"))
            .select("source", "started_at", F.max("_last").over(whole).alias("ended_at"),
                    F.sum("n").over(whole).alias("n_errors"), "template", "n")
            .where(F.col("n_errors") >= min_errors))


def error_incidents(lines: DataFrame, gap_s: int = 120, min_errors: int = 20) -> DataFrame:
    """Bursts of any machines that overlap in time, as one incident each.

    ``first_source`` is the machine whose burst began first and
    ``top_template`` the template of most errors; ties go to the smallest.
    """
    bursts = error_bursts(lines, gap_s, min_errors).withColumn("_fleet", F.lit(0))
    joined = chained(bursts, "incident", "_fleet", "started_at", "ended_at", 0)
    per_template = F.sum("n").over(Window.partitionBy("incident", "template"))
    return (joined.withColumn("_n", per_template).groupBy("incident")
            .agg(F.max("ended_at").alias("ended_at"), F.count_distinct("source").alias("n_sources"),
                 F.sum("n").alias("n_errors"), F.min(F.struct("started_at", "source")).alias("first"),
                 F.min(F.struct((-F.col("_n")).alias("n"), "template")).alias("top"))
            .select(F.col("incident").alias("started_at"), "ended_at", "n_sources", "n_errors",
                    F.col("first.source").alias("first_source"), F.col("top.template").alias("top_template"),
                    (-F.col("top.n")).alias("n_top")))


def burst_precursors(lines: DataFrame, lead_s: int = 600, gap_s: int = 300, min_errors: int = 5,
                     max_chance: float = 0.01) -> DataFrame:
    """Kinds of message seen before bursts more often than in ordinary periods of the same machines.

    Small bursts count, too, as learning needs many of them.  A kind is a
    message whose words with digits are masked.  It precedes a burst if it occurs in the ``lead_s`` seconds before it.  Bursts that
    follow another within that time count as one with it, so that errors do
    not announce themselves.  ``expected`` is how many bursts the kind would
    precede if it came no more often than in the machine's periods of
    ``lead_s`` seconds that are away from bursts and hold any line.

    ``chance`` bounds the probability that any of the kinds examined precedes
    so many bursts by accident (Hoeffding's bound for the sum of independent
    trials, times the number of kinds).  Rows are kept up to ``max_chance``.
    Lines are only counted as present or absent per period.  These rows are
    stored once, as several steps read them.
    """
    def period(at: Column) -> Column:
        return F.floor(at / lead_s)

    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    at = seconds_between(epoch, "event_ts")
    seen = (parse(lines, ["source", "message", "event_ts"]).where("event_ts IS NOT NULL")
            .groupBy("source", P.mask_numbered_words("message").alias("kind"), period(at).alias("period"))
            .agg(F.min(at).alias("first"), F.max(at).alias("last")).checkpoint())
    bursts = error_bursts(lines, gap_s, min_errors).select("source", "started_at", "ended_at").distinct()
    bursts = (chained(bursts, "burst", "source", "started_at", "ended_at", lead_s)
              .groupBy("source", seconds_between(epoch, "burst").alias("start"))
              .agg(seconds_between(epoch, F.max("ended_at")).alias("end")).checkpoint())

    # the time before a burst touches two periods; their first and last sighting tell whether one lies in it
    before = bursts.select("source", "start", F.explode(F.sequence(
        period(F.col("start") - lead_s), period(F.col("start") - 1))).alias("period"))
    preceded = (seen.join(before, ["source", "period"])
                .where((F.col("last") >= F.col("start") - lead_s) & (F.col("first") < F.col("start")))
                .select("kind", "source", "start").distinct()
                .groupBy("kind").agg(F.count("*").alias("n_preceded"), F.count_distinct("source").alias("n_sources")))

    busy = bursts.select("source", F.explode(F.sequence(
        period(F.col("start") - lead_s), period(F.col("end")))).alias("period")).distinct()
    ordinary = seen.join(busy, ["source", "period"], "left_anti")
    machines = (bursts.groupBy("source").agg(F.count("*").alias("bursts"))
                .join(ordinary.select("source", "period").distinct().groupBy("source")
                      .agg(F.count("*").alias("periods")), "source", "left")
                .select("source", "bursts", (F.col("bursts") / (F.coalesce("periods", F.lit(0)) + 1)).alias("weight")))
    usual = (ordinary.groupBy("source", "kind").agg(F.count("*").alias("n")).join(machines, "source")
             .groupBy("kind").agg(F.sum(F.col("n") * F.col("weight")).alias("usual")))
    totals = machines.agg(F.sum("bursts").alias("n_bursts"), F.sum("weight").alias("unseen"))

    share, p = F.col("n_preceded") / F.col("n_bursts"), F.col("expected") / F.col("n_bursts")
    surprise = share * F.ln(share / p) + F.when(share < 1, (1 - share) * F.ln((1 - share) / (1 - p))).otherwise(0.0)
    kinds = usual.join(preceded, "kind", "full")
    tested = kinds.agg(F.count("*").alias("n_kinds"))
    return (kinds.where("n_preceded IS NOT NULL").join(F.broadcast(totals)).join(F.broadcast(tested))
            .withColumn("expected", F.coalesce("usual", F.lit(0.0)) + F.col("unseen"))
            .where(F.col("n_preceded") > F.col("expected"))
            .withColumn("chance", F.least(F.lit(1.0), F.col("n_kinds") * F.exp(-F.col("n_bursts") * surprise)))
            .where(F.col("chance") <= max_chance)
            .select("kind", "n_bursts", "n_preceded", "n_sources", "expected",
                    (F.col("n_preceded") / F.col("expected")).alias("lift"), "chance"))


# Reference SQL (DuckDB dialect), over the parsed lines of PARSED_LINES_SQL.
ERROR_INCIDENTS_SQL = PARSED_LINES_SQL + """
, errors AS (
  SELECT source, event_ts, regexp_replace(message, '[0-9]+', '#', 'g') AS template,
         coalesce(date_diff('second', lag(event_ts) OVER w, event_ts) > 120, true)::INT AS cut
  FROM parsed WHERE is_error AND event_ts IS NOT NULL WINDOW w AS (PARTITION BY source ORDER BY event_ts, line_id)),
runs AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY event_ts, cut DESC) AS i FROM errors),
pieces AS (SELECT *, sum(cut) OVER (PARTITION BY source ORDER BY i) AS piece FROM runs),
bursts AS (
  SELECT source, piece, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS n
  FROM pieces GROUP BY ALL HAVING count(*) >= 20),
starts AS (
  SELECT DISTINCT started_at AS incident FROM bursts b
  WHERE NOT EXISTS (FROM bursts o WHERE o.started_at < b.started_at AND o.ended_at >= b.started_at)),
members AS (
  SELECT b.*, (SELECT max(incident) FROM starts WHERE incident <= b.started_at) AS incident FROM bursts b),
templates AS (
  SELECT incident, template, count(*) AS n_top FROM members JOIN pieces USING (source, piece)
  GROUP BY incident, template QUALIFY row_number() OVER (PARTITION BY incident ORDER BY count(*) DESC, template) = 1)
SELECT incident, max(ended_at), count(DISTINCT source), sum(n)::BIGINT,
       first(source ORDER BY started_at, source), any_value(template), any_value(n_top)
FROM members JOIN templates USING (incident) GROUP BY incident
"""
