"""Line-first cleaning of documents, and counts that show spam and repetition.

Each line of a text is judged: one that neither ends a sentence nor is continued on the
next line, a menu or a piece of page boilerplate fails and is removed. A document that loses too much
of its text that way is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.words import SPACE, split_words

SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 3
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_LOST = 0.5

# A sentence's end in any script, with any quotes or brackets after it. Thai, Lao and
# Tibetan (the range at the end) mark none or end on a letter-like sign, so any of their
# letters closes a line.
CLOSED_LINE = r"""[.!?:;…。！？．：；।॥۔؟؛։።፧။។\u0E00-\u0FFF]["'”’»」』）)\]]*$"""
# A line this long may be a part of a wrapped paragraph, whose lines differ little in length.
WRAPPED_LENGTH = 40
RAGGED_LENGTH = 15
# Three or more short entries between separators, as in a menu or a breadcrumb trail.
NAVIGATION_LINE = r"^([^|>»•·]{0,40}[|>»•·]){2,}[^|>»•·]{0,40}$"
BOILERPLATE_LINE = (
    r"(?i)\b(accept (all )?cookies|uses? cookies|cookie policy|privacy policy|terms of (use|service)|"
    r"enable javascript|lorem ipsum|click here|sign up (now|for)|log in to|subscribe to our|skip to content|"
    r"share (this )?on (facebook|twitter)|back to top)\b"
)


def _goes_on(line: Column, following: Column) -> Column:
    """Whether a line without a sentence's end is continued on the next one: a long line,
    and a next one that ends a sentence, begins in the middle of one or is about as long."""
    return (F.length(line) >= WRAPPED_LENGTH) & (following != "") & (
        following.rlike(CLOSED_LINE)
        | following.rlike(r"^[\p{Ll}\p{Lo}]")
        | (F.abs(F.length(line) - F.length(following)) <= RAGGED_LENGTH)
    )


def _judged_lines(text: Column) -> Column:
    """The lines of a text, each with whether it is running text. A blank line passes."""
    lines = F.split(text, "\n")
    tidy = F.transform(lines, lambda line: F.regexp_replace(line, f"^[{SPACE}]+|[{SPACE}]+$", ""))
    pairs = F.arrays_zip(lines.alias("line"), tidy.alias("tidy"), F.slice(tidy, 2, F.size(lines)).alias("following"))

    def judge(p: Column) -> Column:
        closed = p["tidy"].rlike(CLOSED_LINE) | _goes_on(p["tidy"], F.coalesce(p["following"], F.lit("")))
        running = closed & ~p["tidy"].rlike(NAVIGATION_LINE) & ~p["tidy"].rlike(BOILERPLATE_LINE)
        return F.struct(p["line"].alias("line"), ((p["tidy"] == "") | running).alias("passes"))

    return F.transform(pairs, judge)


def clean_text(text: Column) -> Column:
    """The lines of a text that pass, in order; null for a null text."""
    return F.array_join(F.filter(_judged_lines(text), lambda j: j["passes"])["line"], "\n")


def _repeated_words(words: Column, windows: Column) -> Column:
    """How many words lie in windows that are found twice or more. ``windows`` holds a
    struct of hash and position for each, sorted, so equal ones are neighbours."""
    hash_at = lambda k: F.get(windows, k)["hash"]
    places = F.filter(
        F.transform(
            windows,
            lambda w, k: F.when((w["hash"] == hash_at(k - 1)) | (w["hash"] == hash_at(k + 1)), w["place"]),
        ),
        lambda place: place.isNotNull(),
    )
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    covered = F.aggregate(
        F.array_sort(places),
        start,
        lambda done, place: F.struct(
            (place + WINDOW_WORDS).alias("end"),
            (done["total"] + place + WINDOW_WORDS - F.greatest(place, done["end"])).alias("total"),
        ),
        lambda done: done["total"],
    )
    return F.when(F.size(words) > WINDOW_WORDS, covered).otherwise(0).cast("bigint")


def quality_report(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every whole text of ``docs``; a null text has no words.

    Returns ``id_column`` and, as long: n_words; word_chars (characters in words);
    n_symbols (of ``# * $ % & | < >``); n_dup_lines (lines with a word that equal an
    earlier line); n_repeat_words (words in three-word windows found twice or more);
    n_lost_words (in removed lines). base_failed is true with fewer than 50 words or
    when over half of them are repeated. kept is true if that is false and at most
    half of the words are lost."""
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), value.alias("text"), split_words(value).alias("words"))
    place = F.when(F.size("words") > WINDOW_WORDS, F.sequence(F.lit(1), F.size("words") - WINDOW_WORDS + 1))
    word = lambda k: F.get(F.col("words"), k)
    window = lambda k: F.struct(F.xxhash64(*(word(k + j - 1) for j in range(WINDOW_WORDS))).alias("hash"), k.alias("place"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    rows = rows.select(
        "id",
        "words",
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
        F.filter(_judged_lines(F.col("text")), lambda j: ~j["passes"])["line"].alias("failing"),
        F.sort_array(F.transform(place, window)).alias("windows"),
    )
    counted = rows.select(
        "id",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("words"), F.col("windows")).alias("n_repeat_words"),
        F.size(split_words(F.array_join("failing", "\n"))).cast("bigint").alias("n_lost_words"),
    )
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    return counted.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeated).select(
        F.col("id").alias(id_column),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("n_lost_words") <= MOST_LOST * F.col("n_words"))).alias("kept"),
        "n_lost_words",
    )
