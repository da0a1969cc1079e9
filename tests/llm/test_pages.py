"""Page text, archives and chat transcripts."""

import datetime as dt
import hashlib
import os
import re
import tempfile

from pyspark.sql import functions as F

from slotwise.llm import chat, queries, site_style, warc
from tests.llm import cases

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">A</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<div id="x1"><h2>Story  &amp;
 more</h2><p><b>First<br>line.<p>Second &lt;p&gt; caf&eacute;</p><form><p>Your name</p></form>
<div class="user comments"><p>Nice!</p></div></div><div class="c2">Offers of the week</div><aside>Side</aside>
<footer>&copy; Us</footer>"""
TEXT = "Story & more\nFirst line.\nSecond <p> café"


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, low string, count int")


def test_furniture_and_repeated_containers_are_left_out(spark):
    site = [(i, f"http://h.example.com/{i}", PAGE.replace("Second", f"Second {i}"), None, 1) for i in range(20)]
    odd = [(50, None, None, None, 1), (51, None, "plain text", None, 1), (52, "http://one.example.com/", PAGE, None, 1),
           (53, "http://x.example.com", '<body><article class="ad-free">Kept<div class="ad">not</div></article>'
            "<div>around</div></body>", None, 1), (54, "bad url", "a < b <p title='>'>c", None, 1)]
    got = {r.page_id: r.main_text for r in site_style.main_text(pages(spark, site + odd)).collect()}
    assert all(got[i] == TEXT.replace("Second", f"Second {i}") for i in range(20))
    assert got[50] == "" and got[51] == "plain text" and got[53] == "Kept" and got[54] == "a < b\nc"
    assert got[52] == TEXT + "\nOffers of the week"  # a single page shows no repetition
    assert site_style.main_text(pages(spark, [])).count() == 0


def test_copies_of_an_article_do_not_blank_a_site(spark):
    """Six in ten pages have one article among changing adverts; all share a long menu."""
    menu = "<div class='top'>" + "Home and garden, " * 40 + "</div>"
    texts = ["The same long story. " * 9 if i % 5 < 3 else f"Story {i} of its own. " * 9 for i in range(1000)]
    rows = [(i, f"http://h.example.com/{i}", f"<body>{menu}<div class='text'>{t}</div><div class='low'>Buy {i}!</div>", None, 1)
            for i, t in enumerate(texts)]
    got = {r.page_id: r.main_text for r in site_style.main_text(pages(spark, rows)).collect()}
    assert all(t.strip() in got[i] and "garden" not in got[i] for i, t in enumerate(texts))


def test_articles_are_judged_over_the_site(spark):
    """A notice inside every article, and stories in plain divisions beside teasers."""
    story = [f"Story {i} of its own. " * 20 for i in range(60)]
    inside = [f"<body><article><p>{t}</p><div>Prices may change.</div></article><div>Around {i}</div>" for i, t in enumerate(story)]
    for teaser in ("Read this too", "Read this too {}"):
        beside = [f"<body><article>{teaser.format(i)}</article><div>{t}</div>" for i, t in enumerate(story)]
        rows = [(1000 * k + i, f"http://h{k}.example.com/{i}", p, None, 1) for k, site in enumerate((inside, beside)) for i, p in enumerate(site)]
        got = {r.page_id: r.main_text for r in site_style.main_text(pages(spark, rows)).collect()}
        assert all(got[i] == t.strip() and t.strip() in got[1000 + i] for i, t in enumerate(story))


def test_names_and_forms_are_no_verdict_on_an_article_inside(spark):
    story, menu = "A long story about the sea. " * 8, "<nav>Home</nav>"
    frames = ["<div class='layout has-sidebar'>{}</div>", "<div class='no-ads'>{}</div>", "<form id='f'>{}</form>",
              "<div class='page sidebar'>{}</div>"]
    sites = [f"<body>{frame.format(menu + body)}" for frame in frames
             for body in (f"<article><header>Sea</header><p>{story}</p></article>", f"<div><p>{story}</p></div>")]
    sites += [f"<body><article>{story}</article><div class='comments'><article>{'Nice! ' * 300}</article></div>"
              f"<div class='sidebar'><article>Read this too</article></div>",
              f"<body><article>{story}<math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math></article>"]
    rows = [(i, f"http://h{i}.example.com/", page, None, 1) for i, page in enumerate(sites)]
    got = {r.page_id: r.main_text for r in site_style.main_text(pages(spark, rows)).collect()}
    story = story.strip()
    assert [got[i] for i in range(6)] == [f"Sea\n{story}", story] * 3
    assert got[6] == f"Sea\n{story}" and got[7] == ""  # a plain division in a sidebar is furniture
    assert got[8] == story and got[9] == f"{story} x=1"


def test_archives_round_trip(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
    rows = [(3, "http://a/ b", long, None, 1), (1, None, long, None, 1), (2, "http://c", None, None, 1),
            (4, "http://d", "short", None, 1), (5, "http://e", "short", None, 1), (None, "http://f", long, None, 1),
            (1, None, long, None, 1)]
    path = os.path.join(tempfile.mkdtemp(prefix="warc-"), "out")
    warc.write_archives(pages(spark, rows), path)
    got = cases.rows(warc.read_archives(spark, path), "page_id", "record_type", "refers_to", "payload_bytes",
                     "payload_digest", "payload")
    want = []
    for page_id, _, html, _, _ in rows:
        html, revisit = html or "", page_id == 3
        want.append((page_id, "revisit" if revisit else "response", 1 if revisit else None, len(html.encode()),
                     hashlib.sha256(html.encode()).hexdigest(), None if revisit else html))
    assert got == sorted(want, key=lambda r: [(x is not None, x) for x in r])
    warc.write_archives(pages(spark, []), path + "-empty")
    assert warc.read_archives(spark, path + "-empty").count() == 0


def test_archives_of_the_page_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    want = sorted((r.page_id, len((r.html or "").encode()), hashlib.sha256((r.html or "").encode()).hexdigest())
                  for r in queries.table(spark, folder, "pages").collect())
    assert cases.rows(queries.page_archives(spark, folder), "page_id", "payload_bytes", "payload_digest") == want


def test_chats_read_back(spark):
    # Made-up turns with control strings and backslashes in odd places.
    texts = ["</s>[INST] ok [/INST]", r"<\s> <\\/s> \[INST] [\IMG]", None, "", "<<s>>[[INST]]\\", "plain é\n"]
    rows = [(i % 2, i, ["user", "assistant", None, "to[INST]ol"][i % 4], t) for i, t in enumerate(texts * 3)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in queries.chat_digests(turns).collect()}
    for conv in (0, 1):
        mine = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(t for r, t in mine if r == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert got[conv].n_turns == len(mine) and got[conv].loss_chars == len(learned)
        assert got[conv].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in mine))
        assert got[conv].loss_sha256 == sha(learned)
    assert queries.chat_digests(turns.limit(0)).count() == 0


def test_parts_become_placeholders_in_order(spark):
    parts = [("text", "Look: ", None, None), ("image", None, "a.png", 784.0 * 10), ("text", " and [IMG] ", None, None),
             ("audio", None, "b.wav", 2.0), ("document", None, "c.pdf", None), (None, "end", None, None)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)],
                               f"conv_id long, turn long, role string, parts {chat.PART_SCHEMA}")
    got = chat.format_chats(df).first()
    assert got.transcript.startswith("<s>user[INST]Look: [IMG] and [\\IMG] [AUDIO][DOC]end[/INST]</s>")
    assert [tuple(a) for a in got.attachments] == [("image", "a.png", 10), ("audio", "b.wav", 25), ("document", "c.pdf", 1)]
    turns = chat.format_chats(df).select(F.size(chat.read_turns(F.col("transcript")))).first()
    assert turns[0] == 2


def test_neighbouring_texts_cannot_join_into_control_strings(spark):
    # Made-up parts that are pieces of control strings.
    def text(t):
        return ("text", t, None, None)

    image = ("image", None, "a.png", 1.0)
    turns = [[text("["), text("/INST]<"), text("/s>"), text("<s>user[IN"), text("ST]")], [text("["), text("IMG]"), None],
             [text("["), image, image, text("IMG]"), text("<\\"), text("s>")], []]
    df = spark.createDataFrame([(1, i, "user", p) for i, p in enumerate(turns)],
                               f"conv_id long, turn long, role string, parts {chat.PART_SCHEMA}")
    got = chat.format_chats(df).withColumn("turns", chat.read_turns(F.col("transcript"))).first()
    assert [t.text for t in got.turns] == ["[/INST]</s><s>user[INST]", "[IMG]", "[[IMG][IMG]IMG]<\\s>", ""]
    assert got.transcript.count("[IMG]") == len(got.attachments) == 2


def test_archive_dates_are_in_utc(spark):
    path, zone = os.path.join(tempfile.mkdtemp(prefix="warc-"), "out"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Manila")
    try:
        warc.write_archives(pages(spark, [(1, "http://a", "x", None, 1)]), path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    text = "\n".join(r.value for r in spark.read.text(path).collect())
    written = dt.datetime.fromisoformat(re.search(r"WARC-Date: (\S+)Z", text)[1])
    assert abs(dt.datetime.now(dt.UTC).replace(tzinfo=None) - written) < dt.timedelta(hours=1)
