"""Learned views of the logs: error templates, unusual error hours, unusual logins, error forecasts.

All four learn from aggregates that Spark computes per group with partial
aggregation (per message, per machine-hour, per user-hour, per machine-day),
so the learned state is small next to the lines and is joined back by key.
Windows run per machine over its hours or days only, whose number is bounded
by the time span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.approx import hourly_error_counts
from logloom.operators.errors import error_messages
from logloom.operators.parse import unique_lines
from logloom.operators.sessions import start_lines

WILDCARD = "<*>"


# ------------------------------------------------------------ error templates

def error_template_mining(lines: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Cluster error messages into templates and count lines per template and machine.

    Messages are cut into space-separated tokens; tokens holding a digit
    (process ids, sectors, ports, addresses) become ``<*>``.  Messages with
    the same number of tokens and the same first token form a cluster, as in
    a one-level parse tree.  A token position whose most frequent value is in
    less than ``min_share`` of the cluster's lines is a parameter and becomes
    ``<*>`` as well; a share, unlike a number of values, means the same
    however long the log is.  Lines are counted per machine and message
    first, so a burst of identical lines costs one row.

    Templates that differ only in words that some messages lack are joined
    under the longest (see :func:`longer_forms`).  ``optional`` lists those
    words; ``example`` is a message that has them all, from any machine.
    """
    counted = error_messages(lines).groupBy("source", "message").agg(F.count("*").alias("n")).checkpoint()
    messages = (counted.groupBy("message").agg(F.sum("n").alias("n"))
                .withColumn("tokens", F.transform(
                    F.split(F.btrim("message"), " +"),
                    lambda t: F.when(t.rlike("[0-9]"), F.lit(WILDCARD)).otherwise(t))))
    messages = messages.withColumn(
        "cluster", F.concat_ws("|", F.size("tokens").cast("string"), F.col("tokens")[0]))
    by_value = (messages.select("cluster", "n", F.posexplode("tokens").alias("pos", "token"))
                .groupBy("cluster", "pos", "token").agg(F.sum("n").alias("n")))
    variable = (by_value.groupBy("cluster", "pos").agg((F.max("n") / F.sum("n")).alias("share"))
                .where(F.col("share") < min_share)
                .groupBy("cluster").agg(F.collect_set("pos").alias("variable")))
    templates = (messages.join(variable, "cluster", "left")
                 .select("message", "n", F.array_join(F.transform(
                     "tokens", lambda t, i: F.when(
                         F.array_contains(F.coalesce("variable", F.array().cast("array<int>")), i),
                         F.lit(WILDCARD)).otherwise(t)), " ").alias("template")).checkpoint())
    longer = longer_forms(templates.groupBy("template").agg(F.sum("n").alias("n")))
    named = (templates.join(longer, "template", "left")
             .select("message", F.coalesce("longer", "template").alias("template"), "words"))
    forms = named.groupBy("template").agg(
        F.min(F.when(F.col("words").isNull(), F.col("message"))).alias("example"),
        F.sort_array(F.collect_set("words")).alias("optional"))
    return (counted.join(named, "message").groupBy("source", "template")
            .agg(F.sum("n").alias("n_lines"), F.count("*").alias("n_messages"))
            .join(forms, "template").select("source", "template", "n_lines", "n_messages", "example", "optional"))


def longer_forms(templates: DataFrame, max_words: int = 3, min_shared: int = 3, max_length: int = 100) -> DataFrame:
    """``template, longer, words``: templates that are another one without up to ``max_words`` words in a row.

    Every template is spelled out without each such run of words and looked up
    among the others, so no two templates are compared that do not match.  The
    first word stays, and at least ``min_shared`` further words that are no
    parameters.  Of several longer forms, the one with most lines (``n``)
    counts; forms of forms are followed to the longest.  Templates of over
    ``max_length`` words have no shorter forms.
    """
    tokens, size = F.split("template", " "), F.size("tokens")
    rest = F.concat(F.slice("tokens", F.lit(1), F.col("at")), F.slice("tokens", F.col("at") + F.col("run") + 1, size))
    shorter = (templates.select("template", "n", tokens.alias("tokens"))
               .where((size > 1 + min_shared) & (size <= max_length))
               .withColumn("at", F.explode(F.sequence(F.lit(1), size - 1)))
               .withColumn("run", F.explode(F.sequence(F.lit(1), F.least(F.lit(max_words), size - F.col("at")))))
               .select("n", F.col("template").alias("longer"), rest.alias("rest"),
                       F.array_join(F.slice("tokens", F.col("at") + 1, F.col("run")), " ").alias("words"))
               .where(F.size(F.array_remove("rest", WILDCARD)) > min_shared)
               .select("n", "longer", "words", F.array_join("rest", " ").alias("template")))
    links = (shorter.join(templates.select("template"), "template").groupBy("template")
             .agg(F.min(F.struct((-F.col("n")).alias("n"), "longer", "words")).alias("best"))
             .select("template", "best.longer", "best.words").checkpoint())
    while True:
        further = links.select(F.col("template").alias("longer"), F.col("longer").alias("further"))
        links = links.join(further, "longer", "left").checkpoint()
        if links.where("further IS NOT NULL").isEmpty():
            return links.select("template", "longer", "words")
        links = links.select("template", F.coalesce("further", "longer").alias("longer"), "words")


# ------------------------------------------------------------ error-rate anomalies

def error_rate_anomalies(lines: DataFrame, min_history: int = 24,
                         threshold: float = 4.0, min_errors: int = 5) -> DataFrame:
    """Score each machine-hour's error count against that machine's preceding hours.

    The baseline of an hour is the mean and standard deviation of the
    machine's earlier hours that had timed lines (hours
    without errors count as 0).  The score is the excess over the mean in
    units of ``sqrt(max(variance, mean, 1))``, a Poisson-style floor so quiet
    machines do not flag single errors.  An hour is flagged when the score
    is at least ``threshold``, at least ``min_errors`` errors were logged and
    the baseline rests on ``min_history`` hours.
    """
    per_hour = hourly_error_counts(lines).withColumn(
        "t", F.unix_seconds(F.col("hour").cast("timestamp")) / 3600)
    w = (Window.partitionBy("source").orderBy("t")
         .rangeBetween(Window.unboundedPreceding, -1))
    scored = (per_hour
              .withColumn("baseline_hours", F.count("*").over(w))
              .withColumn("baseline_mean", F.avg("n_errors").over(w))
              .withColumn("baseline_var", F.var_pop("n_errors").over(w)))
    spread = F.sqrt(F.greatest(F.coalesce("baseline_var", F.lit(0.0)),
                               F.coalesce("baseline_mean", F.lit(0.0)), F.lit(1.0)))
    scored = scored.withColumn(
        "score", (F.col("n_errors") - F.coalesce("baseline_mean", F.lit(0.0))) / spread)
    flagged = ((F.col("score") >= threshold) & (F.col("n_errors") >= min_errors)
               & (F.col("baseline_hours") >= min_history))
    return scored.select("source", "hour", "n_errors", "baseline_hours",
                         F.col("baseline_mean").cast("double").alias("baseline_mean"),
                         F.sqrt("baseline_var").alias("baseline_std"),
                         F.col("score").cast("double").alias("score"),
                         flagged.alias("is_anomaly"))


# ------------------------------------------------------------ login-time anomalies

def login_time_anomalies(lines: DataFrame, min_history: int = 10,
                         threshold: float = 6.0) -> DataFrame:
    """Score each session start by how unusual its hour of day and machine are for its user.

    From the user's other starts (the start itself left out), the chance of
    its hour of day and of its machine are estimated with add-one smoothing
    (24 hours; the user's machines plus one unseen).  The score is
    ``-log2 P(hour) - log2 P(machine)``; a start is unusual when the score is
    at least ``threshold`` bits and the user has ``min_history`` other starts.
    """
    starts = (start_lines(lines, "event_ts")
              .where(F.col("event_ts").isNotNull())
              .select("line_id", "source", "user_name", "event_ts",
                      F.hour("event_ts").alias("hour")))
    per_user = starts.groupBy("user_name").agg(
        F.count("*").alias("n_user"), F.count_distinct("source").alias("n_machines"))
    per_hour = starts.groupBy("user_name", "hour").agg(F.count("*").alias("n_hour"))
    per_source = starts.groupBy("user_name", "source").agg(F.count("*").alias("n_source"))
    history = F.col("n_user") - 1
    p_hour = (F.col("n_hour") - 1 + 1) / (history + 24)
    p_source = (F.col("n_source") - 1 + 1) / (history + F.col("n_machines") + 1)
    scored = (starts.join(per_user, "user_name").join(per_hour, ["user_name", "hour"])
              .join(per_source, ["user_name", "source"])
              .withColumn("p_hour", p_hour.cast("double"))
              .withColumn("p_source", p_source.cast("double"))
              .withColumn("score", -F.log2("p_hour") - F.log2("p_source")))
    return scored.select("line_id", "source", "user_name", "event_ts", "hour",
                         history.alias("n_history"), "p_hour", "p_source", "score",
                         ((F.col("score") >= threshold) & (history >= min_history))
                         .alias("is_unusual"))


# ------------------------------------------------------------ error forecast

def daily_error_counts(lines: DataFrame) -> DataFrame:
    """Error lines per machine and event day, with 0 for quiet days inside its active span."""
    days = (error_messages_with_day(lines)
            .groupBy("source", "day").agg(F.count_if("is_error").cast("bigint").alias("n")))
    span = days.groupBy("source").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    grid = span.select("source", F.explode(F.sequence("first", "last")).alias("day"))
    return (grid.join(days, ["source", "day"], "left")
            .select("source", "day", F.coalesce("n", F.lit(0)).alias("n_errors")))


def error_messages_with_day(lines: DataFrame) -> DataFrame:
    return (unique_lines(lines, "source", "event_ts", "is_error")
            .where(F.col("event_ts").isNotNull())
            .select("source", F.to_date("event_ts").alias("day"), "is_error"))


def error_count_forecast(lines: DataFrame, horizon: int = 7, half_life_days: float = 14.0) -> DataFrame:
    """Forecast each machine's daily error lines for the ``horizon`` days after its last day.

    The model is fitted per machine on its whole history, where a day's
    weight halves every ``half_life_days``: a least-squares line through the
    daily counts plus a day-of-week offset (mean residual of that weekday).  Intervals are +-1.96 residual
    standard deviations; forecasts and bounds are clipped at 0.  Fitting
    uses only sums per machine, so it is one aggregation.
    """
    daily = daily_error_counts(lines)
    last = daily.groupBy("source").agg(F.max("day").alias("last_day"))
    recent = (daily.join(last, "source")
              .withColumn("t", F.datediff("day", "last_day").cast("double"))
              .withColumn("w", F.pow(F.lit(0.5), -F.col("t") / half_life_days))
              .withColumn("y", F.col("n_errors").cast("double")))
    fit = recent.groupBy("source", "last_day").agg(
        *[F.sum(F.expr(product)).alias(name) for name, product in [
            ("n", "w"), ("st", "w * t"), ("sy", "w * y"), ("stt", "w * t * t"), ("sty", "w * t * y")]])
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom > 1e-9, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    fit = (fit.withColumn("slope", slope)
           .withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")))
    resid = (recent.join(fit.select("source", "slope", "intercept"), "source")
             .withColumn("r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t")))
             .withColumn("dow", F.dayofweek("day")))
    weekday = resid.groupBy("source", "dow").agg(
        (F.sum(F.col("w") * F.col("r")) / F.sum("w")).alias("dow_effect"))
    spread = resid.groupBy("source").agg(
        F.sqrt(F.sum(F.expr("w * r * r")) / F.sum("w")).alias("sigma"))
    ahead = fit.select("source", "last_day", "slope", "intercept",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    ahead = (ahead.withColumn("day", F.date_add("last_day", F.col("h")))
             .withColumn("dow", F.dayofweek("day"))
             .join(weekday, ["source", "dow"], "left").join(spread, "source", "left"))
    point = (F.col("intercept") + F.col("slope") * F.col("h")
             + F.coalesce("dow_effect", F.lit(0.0)))
    sigma = F.coalesce("sigma", F.lit(0.0))
    return ahead.select("source", "day", F.col("h").alias("days_ahead"),
                        F.greatest(point, F.lit(0.0)).alias("forecast"),
                        F.greatest(point - 1.96 * sigma, F.lit(0.0)).alias("lower"),
                        F.greatest(point + 1.96 * sigma, F.lit(0.0)).alias("upper"))
