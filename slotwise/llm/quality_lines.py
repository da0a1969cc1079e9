"""Line-first cleaning of documents.

Rules judge single lines: boilerplate phrases, navigation bars, and lines without
any sentence punctuation.  Failing lines are removed, and a document that loses
too much of its text with them is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.words import BLANKS, filled, let, words

# Phrases that stand in page furniture rather than in the text itself.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|cookie policy|privacy policy|terms of (?:use|service)"
    r"|enable javascript|we use cookies|accept cookies|subscribe to our|sign up for"
    r"|click here|read more|log in|licensed under|lorem ipsum)\b")
# A phrase for every so many words makes a line boilerplate; a paragraph may well have one.
WORDS_PER_PHRASE = 20
# Characters between the entries of a navigation bar.
SEPARATORS = r"[|›»•·>]"
# Full stops, question and exclamation marks of many scripts.
SENTENCE_END = r"[.!?…。！？।॥؟۔։።፧။།:;]"


def line_fails(line: Column, max_plain_words: int = 30) -> Column:
    """Whether a line is boilerplate, navigation or unpunctuated.

    Boilerplate has one of its phrases for every ``WORDS_PER_PHRASE`` words or more.
    Navigation has a separator for every four words or more, and three at least.
    A line without sentence punctuation fails if it has over ``max_plain_words``
    words: shorter ones may be headings or list items.
    """
    def judged(n_words: Column) -> Column:
        separators = F.regexp_count(line, F.lit(SEPARATORS))
        return ((F.regexp_count(line, F.lit(BOILERPLATE)) * WORDS_PER_PHRASE >= F.greatest(n_words, F.lit(1)))
                | ((separators >= 3) & (separators * 4 >= n_words))
                | ((n_words > max_plain_words) & ~F.regexp_like(line, F.lit(SENTENCE_END))))

    return let(F.size(words(line)), judged)


def repeated_window_words(tokens: Column) -> Column:
    """Words that lie in a three-word window which the text has twice or more.

    Windows are compared by a 64-bit hash.  Most texts repeat none, which a set of the
    hashes shows; only the others sort their windows to find which ones repeat.
    """
    def window(word: Column, i: Column) -> Column:
        return F.xxhash64(word, F.get(tokens, i + 1), F.get(tokens, i + 2))

    n_windows = F.greatest(F.size(tokens) - 2, F.lit(0))

    def covered(starts: Column) -> Column:
        # Each start covers three words, less those that the next start covers.
        return F.aggregate(
            F.transform(starts, lambda at, i: F.least(
                F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        numbered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(numbered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))
                     | ((i > 0) & F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)))),
            lambda x: x["i"])))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(starts, covered))

    return let(F.slice(F.transform(tokens, window), 1, n_windows), count).cast("long")


def clean_lines(docs: DataFrame, max_lost: float = 0.5, min_words: int = 50,
                max_repeat_percent: int = 50, text_col: str = "text") -> DataFrame:
    """``docs`` with a ``quality`` struct of counts and the verdict, and ``clean_text``.

    ``quality`` has ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in three-word windows found twice or
    more), ``base_failed`` (under ``min_words`` words, or more than
    ``max_repeat_percent`` in repeated windows), ``lost`` (share of the words'
    characters in failing lines) and ``kept``.  ``clean_text`` has the lines that
    pass.  A null text counts as empty and fails.
    """
    text = filled(F.col(text_col))
    lines = F.split(text, "\n")

    def n_chars(t: Column) -> Column:
        return F.length(F.regexp_replace(t, BLANKS, "")).cast("long")

    def repeated_lines(full: Column) -> Column:
        return (F.size(full) - F.size(F.array_distinct(full))).cast("long")

    counted = docs.withColumn("_q", let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_window_words(w).alias("n_repeat_words"))))
    counted = counted.withColumn("clean_text", F.array_join(
        F.filter(lines, lambda line: ~line_fails(line)), "\n"))
    failed = ((F.col("_q.n_words") < min_words)
              | (F.col("_q.n_repeat_words") * 100 > F.col("_q.n_words") * max_repeat_percent))

    def quality(chars: Column) -> Column:
        lost = F.when(chars > 0, 1 - n_chars(F.col("clean_text")) / chars).otherwise(1.0)
        return F.struct(
            F.col("_q.n_words"), chars.alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(F.filter(lines, lambda line: F.length(F.regexp_replace(line, BLANKS, "")) > 0),
                repeated_lines).alias("n_dup_lines"),
            F.col("_q.n_repeat_words"), failed.alias("base_failed"), lost.alias("lost"),
            (~failed & (lost <= max_lost)).alias("kept"))

    return counted.withColumn("quality", let(n_chars(text), quality)).drop("_q")
