"""Documents with odd rows, made up for the tests, and the same check for every operator."""

import datetime as dt

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, count int, label string"
LONG = " ".join(f"word{i % 997} runs." for i in range(60_000))


def documents(spark):
    """Null, empty, blank and very long texts, ties, repeated texts and rows, null sources,
    and extra columns with common names."""
    texts = [None, "", " \t\n", "One word", "one WORD", "É È accents stay. É", LONG, LONG,
             "the cat sat on the mat. " * 30, "a b c d", "A B C D", "x"]
    rows = [(i, t, "en", None if i % 4 == 0 else f"s{i % 3}", None, "k", 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[9], (None, "no id", None, None, None, None, None, None)], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, *columns):
    """The rows as sorted tuples."""
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=lambda r: [(x is not None, x) for x in r])


NOW = dt.datetime(2024, 1, 15)
