"""Find which names of a machine occur as substrings of its lines, without pairing every line with every name.

A user name never holds whitespace, so each occurrence lies inside one
whitespace-separated token of the line.  The lines are cut into tokens; the
distinct tokens of each machine (far fewer than token occurrences: host
names, markers and user names repeat) are cut into every substring whose
length equals the length of some name; those substrings meet the names in
an equi-join on (machine, text).  Only matched tokens go back to their
lines.  The result is exact, and the work grows with the text, not with
lines times names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Java's \s: the characters a user name (\S+) cannot contain
WHITESPACE = r"[ \t\n\x0B\f\r]+"


#: Up to so many names are sent to every task, so that the words of all lines need no shuffle to meet them.
SENT_NAMES = 500_000


def _sent(names: DataFrame) -> DataFrame:
    """``names``, a stored table, marked to be sent to every task if there are not too many."""
    return F.broadcast(names) if names.count() <= SENT_NAMES else names


def _substrings_of_lengths(token: str, lengths: list[int]) -> F.Column:
    """All substrings of ``token`` whose length is one of ``lengths``."""
    lens = ", ".join(str(n) for n in lengths)
    return F.expr(
        f"flatten(transform(filter(array({lens}), n -> n <= length({token})), "
        f"n -> transform(sequence(1, length({token}) - n + 1), "
        f"i -> substring({token}, i, n))))")


def words_to_search(text: str, names: DataFrame) -> F.Column:
    """``text`` without the words that hold no ``name`` of ``names``, as they lack the first letter of each.

    Lines that differ only in times and numbers become equal, unless some
    name begins with a digit.
    """
    firsts = [r[0] for r in names.where("name != ''").select(F.substring("name", 1, 1)).distinct().collect()]
    letters = "".join(f"\\x{{{ord(c):x}}}" for c in sorted(firsts))
    return F.regexp_replace(text, rf"(?<!\S)[^\s{letters}]++(?!\S)", "")


def name_occurrences(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``source, line_id, name`` for every line of ``texts`` containing a name of its source.

    ``texts`` has ``source, line_id, text``; ``names`` has ``source, name``.
    Matching is case-sensitive substring containment; each (line, name)
    appears once.
    """
    names = names.select("source", "name").distinct().checkpoint()
    # distinct name lengths: a short list of small integers
    lengths = sorted(r[0] for r in names.select(F.length("name")).distinct().collect()
                     if r[0])
    if not lengths:
        return texts.sparkSession.createDataFrame([], "source STRING, line_id BIGINT, name STRING")
    tokens = (texts.select("source", "line_id", F.explode(F.array_distinct(F.split("text", WHITESPACE))).alias("token"))
              .where(F.length("token") >= lengths[0]))
    vocabulary = tokens.select("source", "token").distinct()
    pieces = vocabulary.select("source", "token",
                               F.explode(_substrings_of_lengths("token", lengths)).alias("name"))
    matched = pieces.join(_sent(names), ["source", "name"], "left_semi").distinct().checkpoint()
    return (tokens.join(_sent(matched), ["source", "token"])
            .select("source", "line_id", "name").distinct())


# characters that continue a name: letters, digits, '.', '_' and '-'
NAME_CHAR = r"[\p{L}\p{Nd}._-]"
NAME_RUN = NAME_CHAR + "+"
OTHER_RUN = r"[^\p{L}\p{Nd}._\-\s]+"


def _quoted(c: F.Column) -> F.Column:
    """A Java regex matching the text of ``c`` literally."""
    return F.concat(F.lit("\\Q"), F.replace(c, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def whole_token_occurrences(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``source, line_id, name`` where a name of the source occurs in the line as a whole token.

    A whole-token occurrence has neither a letter, digit, '.', '_' nor '-'
    right before or after it.  Each maximal run of such characters inside a
    name is then a maximal run of the line too, so:

    * names made only of those characters are matched by an equi-join with
      the line's runs, which is already exact;
    * other names are joined on their first run and confirmed with a regex;
    * names without any such character lie inside a run of other
      non-space characters, found by :func:`name_occurrences` over those
      (short) runs and confirmed the same way.
    """
    names = names.select("source", "name").distinct().checkpoint()
    runs = texts.select("source", "line_id", F.explode(F.array_distinct(
        F.regexp_extract_all("text", F.lit(NAME_RUN), 0))).alias("run"))
    plain = names.where(F.col("name").rlike("^" + NAME_RUN + "$"))
    exact = (runs.join(_sent(plain.withColumnRenamed("name", "run")), ["source", "run"], "left_semi")
             .select("source", "line_id", F.col("run").alias("name")))
    mixed = (names.where(~F.col("name").rlike("^" + NAME_RUN + "$"))
             .withColumn("anchor", F.regexp_extract("name", NAME_RUN, 0)))
    if mixed.isEmpty():
        return exact.distinct()
    anchored = (runs.join(_sent(mixed.where(F.col("anchor") != "")
                                .withColumnRenamed("anchor", "run")), ["source", "run"])
                .select("source", "line_id", "name"))
    others = (texts.select("source", "line_id",
                           F.explode(F.regexp_extract_all("text", F.lit(OTHER_RUN), 0))
                           .alias("text")))
    no_run = name_occurrences(others, mixed.where(F.col("anchor") == "").select("source", "name"))
    pattern = F.concat(F.lit("(?<!" + NAME_CHAR + ")"), _quoted(F.col("name")),
                       F.lit("(?!" + NAME_CHAR + ")"))
    confirmed = (anchored.unionByName(no_run).distinct()
                 .join(texts, ["source", "line_id"])
                 .where(F.regexp(F.col("text"), pattern))
                 .select("source", "line_id", "name"))
    return exact.unionByName(confirmed).distinct()
