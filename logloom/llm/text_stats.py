"""Statistics of one document's whole text, as Spark column expressions.

A word is a run of characters other than space and ``\\t \\n \\v \\f \\r``.
Nothing leaves the row: there is no shuffle and no Python step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
REPEAT_WIDTH = 8
#: The measures that ``rates`` gives, in order.
RATE_NAMES = ("symbols_per_word", "upper_share", "marks_per_word", "repeat_share", "dup_lines_per_word",
              "copied_share", "digits_per_word", "word_length")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used inside a lambda may be inlined by the optimizer and then
    computed again for each array element; a lambda's own argument is not.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are in a regular expression's character class."""
    return F.octet_length(F.regexp_replace(text, f"[^{characters}]+", ""))


def window_hashes(tokens: Column, width: int) -> Column:
    """One 64-bit hash for each run of ``width`` tokens, in order; empty if there are fewer.

    Hashes of short runs are combined into those of runs up to twice as long.
    """
    def widen(hashes: Column, gap: int) -> Column:
        heads = F.slice(hashes, 1, F.greatest(F.size(hashes) - gap, F.lit(0)))
        return F.transform(heads, lambda h, i: F.xxhash64(h, hashes[i + gap]))

    def grown(hashes: Column, length: int) -> Column:
        if length == width:
            return hashes
        gap = min(length, width - length)
        return let(widen(hashes, gap), lambda wider: grown(wider, length + gap))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda hashes: grown(hashes, 1))


def _covered(hashes: Column, width: int) -> Column:
    """Tokens inside the windows whose hash occurs twice or more."""
    keyed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(k: Column) -> Column:
        same = F.filter(k, lambda x, j: (k[F.greatest(j - 1, F.lit(0))]["h"] == x["h"]) & (j > 0)
                        | (F.get(k, j + 1)["h"] == x["h"]))
        starts = F.sort_array(F.transform(same, lambda x: x["i"]))
        begin = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(starts, begin, lambda a, s: F.struct(
            s.alias("last"), (a["n"] + F.least(F.lit(width), s - a["last"])).alias("n")))["n"]

    return let(keyed, repeated)


def repeated_words(tokens: Column, width: int = REPEAT_WIDTH) -> Column:
    """Number of words inside ``width``-word windows that the text holds twice or more."""
    return let(window_hashes(tokens, width), lambda h: (
        F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_covered(h, width))))


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def text_stats(text: Column) -> Column:
    """All statistics of a text as one struct of longs; a null text counts as empty.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``; ``n_repeat_words``; ``n_unique``, distinct words;
    ``n_upper``, words of two or more characters in capitals; ``n_marks``,
    exclamation marks; ``n_digits``.
    """
    def measured(t: Column) -> Column:
        def of(ws: Column) -> Column:
            upper = F.filter(ws, lambda w: (w != F.lower(w)) & (w == F.upper(w)) & (F.length(w) > 1))
            stats = {
                "n_words": F.size(ws), "word_chars": F.length(F.array_join(ws, "")),
                "n_symbols": count_of(t, SYMBOLS), "n_dup_lines": repeated_lines(t),
                "n_repeat_words": repeated_words(ws), "n_unique": F.size(F.array_distinct(ws)),
                "n_upper": F.size(upper), "n_marks": count_of(t, "!"),
                "n_digits": count_of(t, "0-9"),
            }
            return F.struct(*[v.cast("long").alias(k) for k, v in stats.items()])
        return let(words(t), of)
    return let(F.coalesce(text, F.lit("")), measured)


def rates(s: Column) -> dict[str, Column]:
    """Length-free measures of a text from its ``text_stats``; 0 for an empty text.

    The constant in the denominator damps the rates of very short texts.
    """
    counts = [s["n_symbols"], s["n_upper"], s["n_marks"], s["n_repeat_words"], s["n_dup_lines"],
              s["n_words"] - s["n_unique"], s["n_digits"], s["word_chars"]]
    return {name: count / (s["n_words"] + 5.0) for name, count in zip(RATE_NAMES, counts, strict=True)}
