"""Token encoding, secrets, line quality, toxicity and mixing."""

import hashlib
import os
import random
import re
import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from slotwise.llm import bpe, exact_dedup, mixing, quality_lines, queries, secret_scan, simhash
from slotwise.llm import toxicity as tox
from tests.llm import cases


def corpus(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tokens_equal_the_tokenizer(spark, scale):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    want = []
    for r in queries.table(spark, corpus(scale), "documents").collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        want.append((r.doc_id, len(ids), sha(" ".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False))))
    assert cases.rows(queries.tokens(spark, corpus(scale)), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(want)


def test_odd_strings_equal_the_tokenizer(spark):
    with open(queries.tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    tokenizer, encoder, rnd = Tokenizer.from_str(definition), bpe.TrieEncoder(definition), random.Random(3)
    letters = "aaabbeeinorstthé'’ΣσİßK  ́\x1c\n\t 0129!?.<|>日本語🙂"
    texts = ["".join(rnd.choices(letters, k=rnd.randint(0, 40))) for _ in range(3000)]
    texts += ["a" * 500, "<|endoftext|>x<|startoftext|>", "I'LL they've", "ΟΔΟΣ", "ab<|endoftext|>", "ẛ̣"]
    got, pairs = list(encoder.encode(texts)), []
    for text, ids in zip(texts, got):
        want = tokenizer.encode(text, add_special_tokens=False).ids
        ids = [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)]
        assert ids == want, text
        pairs.append((ids, tokenizer.decode(want, skip_special_tokens=False)))
    decoded = spark.createDataFrame(pairs, "ids array<int>, want string").withColumn(
        "text", bpe.decode(F.col("ids"), queries.tokenizer_file()))
    assert decoded.where("text is null or text != want").count() == 0


def test_every_token_of_the_vocabulary_is_its_own_encoding():
    with open(queries.tokenizer_file(), encoding="utf-8") as f:
        encoder = bpe.TrieEncoder(f.read())
    whole = [t.removesuffix("</w>") for t in encoder.vocab if t.endswith("</w>") and t != "</w>"]
    assert all(ids == encoder.vocab[w + "</w>"].to_bytes(4, "little") for w, ids in encoder.encode_words(whole).items())


def test_base_secrets_and_random_strings(spark):
    # Made-up credentials; none of them opens anything.
    rnd = random.Random(1)
    noise = ["".join(rnd.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40)) for _ in range(40)]
    texts = ['x password = "abcdefghijkl" y', "token: short", "é AKIAABCDEFGHIJKLMN1 deadbeefdeadbeef", None, "",
             "secret=api_key: abcdefghijklmnop", "internationalization-of-the-user-interface-2024"]
    df = spark.createDataFrame(list(enumerate(texts + [f"see {n} now" for n in noise])), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.find_secrets(df).collect()}
    assert got[0] == [("assign", 2, 26)] and got[1] == got[3] == got[4] == got[6] == []
    assert got[2] == [("access", 2, 21), ("hex", 22, 38)]
    assert got[5] == []  # the short match takes up the key's name
    found = sum(got[len(texts) + i] == [("random", 4, 44)] for i in range(len(noise)))
    assert found >= 34
    assert secret_scan.find_secrets(cases.empty(spark)).count() == 0
    assert secret_scan.find_secrets(cases.documents(spark)).count() == 14


def test_copies_of_a_random_string_count_once(spark):
    # Made-up strings; none of them opens anything.
    rnd, letters = random.Random(7), secret_scan.ENCODINGS["base64"][:62]
    noise = ["".join(rnd.choices(letters, k=40)) for _ in range(200)]
    low = next(n for n in noise if 0.3 < secret_scan.randomness(n, "base64") < 0.4)

    def found(texts):
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return {texts[r.doc_id] for r in secret_scan.find_secrets(df).where("size(spans) > 0").collect()}

    assert found([low] * 2) == {low}
    assert found(noise + [low] * 500) == found(noise) and low in found(noise)


def test_randomness_tells_noise_from_words():
    rnd = random.Random(2)
    noise = ["".join(rnd.choices(secret_scan.ENCODINGS["base64"], k=64)) for _ in range(300)]
    p = [secret_scan.randomness(n, "base64") for n in noise]
    assert 0.35 < sum(p) / len(p) < 0.65  # evenly spread
    assert secret_scan.randomness("TheQuickBrownFoxJumpsOverTheLazyDog2024AndRunsAwayFromTheHunters", "base64") < 0.01
    assert secret_scan.infer_encoding("donaudampfschifffahrtsgesellschaft") is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_line_quality_counts(spark, scale):
    want = []
    for r in queries.table(spark, corpus(scale), "documents").collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want.append((r.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                     len(lines) - len(set(lines)), len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words)))
    assert cases.rows(queries.line_quality(spark, corpus(scale)), "doc_id", "n_words", "word_chars", "n_symbols",
                      "n_dup_lines", "n_repeat_words", "base_failed") == sorted(want)


def test_lines_are_cleaned_before_documents_are_judged(spark):
    rnd = random.Random(8)
    prose = "\n".join(" ".join(f"w{rnd.randint(0, 9999)}" for _ in range(12)) + "." for _ in range(6))
    menu = "Home | News | Sport | Weather | Video | Shop"
    texts = [f"{menu}\n{prose}\nAll rights reserved.", "\n".join(f"{menu} {i}" for i in range(30)) + "\n" + prose[:80], None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in quality_lines.clean_lines(df).collect()}
    assert got[0].clean_text == prose and got[0].quality.kept
    assert not got[1].quality.kept and got[1].quality.lost > 0.5 and not got[2].quality.kept
    assert quality_lines.clean_lines(cases.empty(spark)).count() == 0
    assert quality_lines.clean_lines(cases.documents(spark)).count() == 14


def test_a_common_phrase_does_not_fail_a_paragraph(spark):
    rnd = random.Random(9)
    prose = [" ".join(f"w{rnd.randint(0, 9999)}" for _ in range(12)) + "." for _ in range(200)]
    one_line = " ".join([*prose[:100], "Then log in to read more.", *prose[100:]])
    rows = [(0, one_line), (1, "\n".join([*prose, "Privacy policy | Terms of use | All rights reserved."]))]
    got = {r.doc_id: r for r in quality_lines.clean_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got[0].quality.kept and got[0].quality.lost == 0 and got[0].clean_text == one_line
    assert got[1].quality.kept and got[1].clean_text == "\n".join(prose)


def test_toxicity_of_held_out_documents(spark):
    scored = queries.toxic_documents(spark, corpus("sf0.1")).join(
        queries.table(spark, corpus("sf0.1"), "labels").select("doc_id", "toxic"), "doc_id").where("held_out").collect()
    toxic, clean = [r for r in scored if r.toxic == 1], [r for r in scored if r.toxic == 0]
    ahead = sum((t.score > c.score) + 0.5 * (t.score == c.score) for t in toxic for c in clean)
    assert ahead / len(toxic) / len(clean) > 0.95
    assert sum(r.predicted for r in toxic) > 0.75 * len(toxic) and sum(r.predicted for r in clean) < 0.01 * len(clean)


def test_offending_sentences_are_found(spark):
    # Made-up insults mark the toxic documents.
    text = [("The sun is out. " + ("You are a blorp. " if i % 3 == 0 else "You are a friend. ") + f"It is day {i % 9}.")
            for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(text)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = tox.train_toxicity(docs, labels)
    found = docs.limit(1).select(tox.toxicity(F.col("text"), model).alias("t")).first().t
    assert found.score > 0.5 and [text[0][s.start:s.end].strip() for s in found.sentences] == ["You are a blorp"]
    odd = cases.documents(spark).select(tox.toxicity(F.col("text"), model)["score"].alias("s"))
    assert odd.where("s between 0 and 1").count() == 14
    assert tox.train_toxicity(cases.empty(spark), labels).weights == {}


def test_long_clean_documents_stay_clean(spark):
    """Clean documents strung together to 10,000 sentences, alone and with one toxic document."""
    docs = queries.table(spark, corpus("sf0.1"), "documents")
    model = queries.toxicity_model(spark, docs, corpus("sf0.1"))
    labelled = docs.join(queries.table(spark, corpus("sf0.1"), "labels"), "doc_id").where(queries.held_out(F.col("doc_id")))
    scored = labelled.select("toxic", "text", tox.toxicity(F.col("text"), model)["score"].alias("s")).orderBy("doc_id").collect()
    clean = "\n".join(r.text for r in scored if r.toxic == 0 and r.s < 0.5)
    while len(tox.SENTENCE.findall(clean)) < 10_000:
        clean += "\n" + clean
    toxic = next(r.text for r in scored if r.toxic == 1 and r.s > 0.5)
    long = spark.createDataFrame([(0, clean), (1, clean + "\n" + toxic), (2, "Nothing known. " * 100_000)], "doc_id int, text string")
    got = dict(cases.rows(long.select("doc_id", tox.toxicity(F.col("text"), model)["score"].alias("s")), "doc_id", "s"))
    assert got[0] < 0.5 and got[2] < 0.5 < got[1]


def test_mix_meets_its_targets(spark):
    rnd = random.Random(4)
    rows = [(i, " ".join(["w"] * rnd.randint(1, 300)), rnd.choice(["a"] * 6 + ["b", "c", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    got = mixing.mix_sources(df).collect()
    assert len(got) == 3000 and all(0 <= r.copies <= 3 for r in got)
    total = sum(r.size for r in got)
    sizes = {s: sum(r.size for r in got if r.source == s) for s in ("a", "b", "c", None)}
    targets, weights, open_ = {}, {"a": 1, "b": 2, "c": 3, None: 1}, set(sizes)
    while True:  # share what is left by weight until no source is over its limit
        left = total - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not full:
            break
        targets |= {s: 3 * sizes[s] for s in full}
        open_ -= full
    targets |= share
    for source, target in targets.items():
        mine = [r for r in got if r.source == source]
        assert mine[0].target == pytest.approx(target) and mine[0].source_size == sizes[source]
        assert abs(sum(r.size * r.copies for r in mine) - target) <= 150  # half of the longest document
    again = mixing.mix_sources(df.repartition(3)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == sorted(map(tuple, again), key=lambda r: r[0])


def test_mix_of_odd_rows(spark):
    got = mixing.mix_sources(cases.documents(spark))
    assert got.count() == 14 and got.where("copies between 0 and 3").count() == 14
    assert mixing.mix_sources(cases.empty(spark)).count() == 0
    mixed = mixing.mixed_documents(cases.documents(spark))
    assert mixed.columns == cases.documents(spark).columns and mixed.count() > 0


def test_stages_select_rows_whatever_their_ids(spark):
    """Null ids, repeated rows, and one id with two texts."""
    rnd = random.Random(11)
    a, b, c, d = (" ".join(f"w{rnd.randint(0, 9999)}" for _ in range(60)) for _ in range(4))
    rows = [(1, a), (1, a), (1, a), (2, b), (3, b), (2, c), (None, d), (None, d), (5, c), (4, c), (4, a)]
    df = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    for kept, ids in ((exact_dedup.drop_exact_copies(df), {a: 4, b: 3, c: 5, d: None}),
                      (simhash.drop_near_copies(df, 4, 4), {a: 1, b: 2, c: 2, d: None})):
        got = kept.collect()
        assert len(got) == 4 and {r.text: r.doc_id for r in got} == ids
    # A single source is taken once, row by row.
    assert Counter((r.doc_id, r.text) for r in mixing.mixed_documents(df).collect()) == Counter(rows)


def test_flight_keeps_totals():
    rnd = random.Random(6)
    sizes = [rnd.randint(1, 1000) for _ in range(400)]
    moved = mixing.flight(sizes, [0.3] * 400, rnd)
    assert sum(0 < p < 1 for p in moved) <= 2
    assert sum(moved) == pytest.approx(120) and sum(s * p for s, p in zip(sizes, moved)) == pytest.approx(0.3 * sum(sizes))


def test_pipeline_stages_take_odd_and_empty_documents(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="odd-"), "documents")
    odd = cases.documents(spark).withColumnsRenamed({"key": "_row", "label": "_id", "count": "_copies"})
    odd.write.parquet(folder)
    for docs in (odd, spark.read.parquet(folder), odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, corpus("sf0.001"))
            assert out.columns == docs.columns and (out.count() > 0) == (docs.count() > 0)
        assert corpus_pipeline.STAGES[-1][1](spark, docs, corpus("sf0.001")).count() == docs.count()


def test_pipeline_runs(spark):
    out = corpus_pipeline.run(spark, corpus("sf0.001"))
    assert 0 < out.select("doc_id").distinct().count() < queries.table(spark, corpus("sf0.001"), "documents").count()


def test_sentences_end_in_other_scripts_too(spark):
    # Made-up words; only the full stops of Armenian, Amharic, Burmese and Urdu matter.
    lines = [("w " * 40 + end,) for end in ("։", "።", "။", "۔", "w")]
    got = spark.createDataFrame(lines, "line string").select(quality_lines.line_fails(F.col("line"))).collect()
    assert [r[0] for r in got] == [False, False, False, False, True]


def test_a_new_word_costs_the_same_however_many_are_kept():
    definition = open(queries.tokenizer_file(), encoding="utf-8").read()

    def seconds(kept):
        encoder, best = bpe.TrieEncoder(definition), 1.0
        encoder.kept = {b"%d" % i: b"" for i in range(kept)}
        for i in range(30):
            start = time.perf_counter()
            list(encoder.encode(["new" + "abcdefghij"[i % 10] * (1 + i // 10)]))
            best = min(best, time.perf_counter() - start)
        return best

    assert seconds(bpe.KEPT_WORDS - 100) < 10 * seconds(0)
