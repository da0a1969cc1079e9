"""Main text of web pages by site style trees.

Pages of a host are made from few templates.  Merging their element trees shows,
for every container element, how it is presented (a menu, an article, a plain
division) and how much its content differs between pages, measured as entropy.
Containers that are presented as page furniture, or repeat the same few contents
all over the site, are of low importance and are left out of each page's text.
That also holds inside an article.  Plain divisions beside an article are left out
where the article is the more important part of the page.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.words import filled
from slotwise.session import write_and_read

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""",
    re.DOTALL)
ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
# Elements whose content is no text of the page.
SKIPPED = frozenset("script style noscript template svg annotation annotation-xml head title iframe object select option "
                    "textarea button canvas audio video".split())
# Elements that end a block of text, and those among them that hold other blocks.
CONTAINERS = frozenset("html body main article section div nav header footer aside form ul ol dl table "
                       "menu dialog fieldset figure details".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption pre hr "
                                "blockquote address figcaption summary legend".split())
FURNITURE = frozenset("nav footer aside form menu dialog".split())
FURNITURE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead banner footer sidebar aside ad ads "
    "advert adverts advertisement advertisements sponsor sponsored promo promotion cookie cookies consent "
    "notice notices alert popup modal newsletter subscribe subscription signup login share sharing social "
    "comment comments disqus reply replies related recommended widget toolbar pagination pager search form "
    "navigation contentinfo complementary".split())
# Names of reader comments and lists of other pages, which may themselves be made of articles.
LISTS = frozenset("comment comments disqus reply replies related recommended".split())
# A name such as "has-sidebar" or "no-ads" says what an element holds or lacks, not what it is.
HOLDS = re.compile(r"(?:has|with|without|no|not|hide|show)[-_]\S*|\S*[-_](?:free|less)")
# An article, a container inside one, an article that is framed by a form or a container with
# a name of furniture, a plain division, and page furniture.
MAIN, INNER, FRAMED, PLAIN, OTHER = 1.0, 0.65, 0.55, 0.5, 0.0
# Inside forms and containers that only their name makes furniture.
FRAME = -1.0
PRESENTATION_WEIGHT, LEAST_IMPORTANCE = 0.6, 0.5


# The path of a container in a form that is the body's own child.
IN_FORM = re.compile(r"(?:/html[^/]*)?(?:/body[^/]*)?/form\b")


@dataclass
class Block:
    """A block of text, the path of its container, and how that is presented."""

    node: str
    presented: float
    text: str


def _names(attributes: dict[str, str]) -> set[str]:
    """The words in an element's class, id and role that may tell what it is."""
    given = " ".join(attributes.get(a, "") for a in ("class", "id", "role")).lower().split()
    return {word for name in given if not HOLDS.fullmatch(name) for word in re.findall("[a-z]+", name)}


def _presented(tag: str, attributes: dict[str, str], inside: float, framed: bool) -> float:
    """How important an element looks, inside one that looks ``inside``.

    A form or a name is evidence against an element, but no verdict on an article in it.
    If the page is ``framed`` as a whole, a form is a plain division.
    """
    if inside == OTHER or "hidden" in attributes:
        return OTHER
    names = _names(attributes)
    if tag in ("article", "main"):
        return MAIN if inside != FRAME else OTHER if names & LISTS else FRAMED
    if tag in ("html", "body"):
        return inside
    if names & LISTS or tag in FURNITURE and tag != "form" or tag == "header" and inside in (PLAIN, FRAME):
        return OTHER
    if names & FURNITURE_NAMES or tag == "form" and not framed:
        return FRAME if inside in (PLAIN, FRAME) else OTHER
    return INNER if inside == MAIN else inside


def blocks(page: str) -> list[Block]:
    """The blocks of text of a page, in order.

    Some sites put each page as a whole into a form.  That is a frame, not a form to fill in.
    """
    found = _blocks(page, framed=False)
    if found and all(IN_FORM.match(b.node) for b in found) and all(b.presented == OTHER for b in found):
        return _blocks(page, framed=True)
    return found


def _blocks(page: str, framed: bool) -> list[Block]:
    out: list[Block] = []
    stack: list[tuple[str, str, float]] = [("", "", PLAIN)]
    pending: list[str] = []
    at, skipping = 0, ""

    def finish() -> None:
        text = " ".join("".join(map(html.unescape, pending)).split())
        pending.clear()
        if text:
            out.append(Block(stack[-1][1], max(stack[-1][2], OTHER), text))

    for token in TOKEN.finditer(page):
        if token.start() < at:
            continue
        if not skipping and token.start() > at:
            pending.append(page[at:token.start()])
        at = token.end()
        closing, tag, rest = token[1], (token[2] or "").lower(), token[3]
        if skipping:
            skipping = "" if closing and tag == skipping or tag == "body" and skipping == "head" else skipping
            if skipping or tag != "body":
                continue
        if not tag:
            continue
        if tag in SKIPPED:
            if not closing and not rest.endswith("/"):
                if tag in ("script", "style", "textarea", "title", "iframe", "noscript"):
                    end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
                    at = end.end() if end else len(page)
                else:
                    skipping = tag
            continue
        if tag == "br":
            pending.append(" ")
        if tag not in BLOCKS:
            continue
        finish()
        if tag not in CONTAINERS:
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
        else:
            attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(rest)}
            style = re.sub(r"\d+", "", " ".join(attributes.get("class", "").split()))
            stack.append((tag, f"{stack[-1][1]}/{tag}.{style}" if style else f"{stack[-1][1]}/{tag}",
                          _presented(tag, attributes, stack[-1][2], framed)))
    if at < len(page) and not skipping:
        pending.append(page[at:])
    finish()
    return out


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def importance(presented, varied):
    """From 0 to 1; ``varied`` is the entropy of an element's contents over a site's pages,
    as a share of the largest possible."""
    return PRESENTATION_WEIGHT * presented + (1 - PRESENTATION_WEIGHT) * varied


def _style_nodes(pages: Column) -> Column:
    """The containers of each page with text, with hashes of their path and content, and the
    length of their text, 0 for page furniture."""
    kind = pa.struct([("node", pa.int64()), ("presented", pa.float64()), ("content", pa.int64()),
                      ("size", pa.int64())])

    @F.arrow_udf("array<struct<node: bigint, presented: double, content: bigint, size: bigint>>")
    def nodes_of(pages: pa.Array) -> pa.Array:
        out = []
        for page in pages.to_pylist():
            nodes: dict[tuple[str, float], list[str]] = {}
            for b in blocks(page):
                nodes.setdefault((b.node, b.presented), []).append(b.text)
            out.append([{"node": _hash(node), "presented": presented, "content": _hash("\n".join(texts)),
                         "size": sum(map(len, texts)) if presented != OTHER else 0}
                        for (node, presented), texts in nodes.items()])
        return pa.array(out, pa.list_(kind))

    return nodes_of(pages)


def main_blocks(found: list[Block], low: set[int]) -> list[Block]:
    """The blocks that are the text of a page, on a site with the containers ``low``.

    An article in ``low`` stays, but displaces nothing.  Others displace each plain
    division that has less text than they, weighed by how both are presented.
    """
    is_low = {node: _hash(node) in low for node in {b.node for b in found}}
    found = [b for b in found if b.presented == MAIN or b.presented != OTHER and not is_low[b.node]]
    weight = {b.node: 0.0 for b in found}
    for b in found:
        weight[b.node] += b.presented * len(b.text)
    articles = sum(weight[n] for n in {b.node for b in found if b.presented in (MAIN, INNER)} if not is_low[n])
    return [b for b in found if b.presented not in (PLAIN, FRAMED) or weight[b.node] >= articles]


def _kept_text(pages: Column, low: Column) -> Column:
    """The main text of each page on a site with the containers ``low``."""
    @F.arrow_udf("string")
    def kept(pages: pa.Array, low: pa.Array) -> pa.Array:
        out = []
        for page, drop in zip(pages.to_pylist(), low.to_pylist()):
            out.append("\n".join(b.text for b in main_blocks(blocks(page), set(drop or ()))))
        return pa.array(out, pa.string())

    return kept(pages, low)


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(filled(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def _distinct_pages(styles: DataFrame) -> DataFrame:
    """The containers of a site's pages, with copies of an article as one page.

    Copies may stand among other menus and adverts, so pages are told apart by their
    largest container alone.  That must not be a menu which all pages share: containers
    count only if their pages have many contents, n pages at least the root of n.
    """
    contents = (styles.select("host", F.explode("nodes").alias("n")).where("n.size > 0")
                .groupBy("host", "n.node", "n.content").count())
    alike = write_and_read(
        contents.groupBy("host", "node").agg(F.count("*").alias("contents"), F.sum("count").alias("pages"))
        .where(F.col("contents") * F.col("contents") < F.col("pages"))
        .groupBy(F.col("host").alias("site")).agg(F.collect_set("node").alias("alike")), "site-alike")
    telling = F.transform("nodes", lambda n: F.struct(
        (~F.coalesce(F.array_contains("alike", n["node"]), F.lit(False)) & (n["size"] > 0)).alias("telling"),
        n["size"].alias("size"), n["content"].alias("content")))
    return (styles.join(alike, F.col("host") == F.col("site"), "left")
            .select("host", F.array_max(telling)["content"].alias("page"), F.explode("nodes").alias("n"))
            .groupBy("host", "page", "n.node", "n.presented").agg(F.min("n.content").alias("content")))


def low_importance_nodes(pages: DataFrame) -> DataFrame:
    """``host`` and ``low``, the containers to leave out of its pages, and articles that matter
    less than a plain division with another text on every page.  ``pages`` has ``host`` and
    ``html``.  Copies of an article count as one page."""
    styles = write_and_read(pages.select("host", _style_nodes(F.col("html")).alias("nodes")), "page-styles")
    per_content = _distinct_pages(styles).groupBy("host", "node", "presented", "content").count()
    # The entropy of contents found c times in n pages is log(n) - sum(c * log(c)) / n.
    total, spread = F.sum("count"), F.sum(F.col("count") * F.log("count"))
    varied = F.when(total > 1, (F.log(total) - spread / total) / F.log(total)).otherwise(1.0)
    judged = per_content.groupBy("host", "node", "presented").agg(varied.alias("varied"))
    least = F.when(F.col("presented") == MAIN, importance(PLAIN, 1.0)).otherwise(LEAST_IMPORTANCE)
    return (judged.where(importance(F.col("presented"), F.col("varied")) < least)
            .where(F.col("presented") != OTHER)  # known from the page alone
            .groupBy("host").agg(F.sort_array(F.collect_set("node")).alias("low")))


def main_text(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``pages`` with ``main_text``: its blocks in order, one per line, white space inside a
    block turned into single spaces.  A page without html or text has an empty one.  Pages
    without a host are judged together as one site."""
    keyed = pages.withColumn("_host", host(F.col(url_col)))
    low = write_and_read(low_importance_nodes(
        keyed.select(F.col("_host").alias("host"), filled(F.col(html_col)).alias("html"))), "site-style")
    low = low.select(F.col("host").alias("_site"), F.col("low").alias("_low"))
    return (keyed.join(low, F.col("_host") == F.col("_site"), "left")
            .withColumn("main_text", _kept_text(filled(F.col(html_col)), F.col("_low")))
            .select(*[c for c in pages.columns if c != "main_text"], "main_text"))
