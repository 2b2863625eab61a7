"""The main text of web pages, without what a site repeats on all of them.

Pages are split into elements.  The subtree of every element is hashed by its tags and
text, and Spark counts on how many pages of a host each hash occurs.  Subtrees that recur
on ``least_pages`` pages and on ``least_share`` of the host's pages are the site's template
and are deleted.  Pages with the same text count as one, so copies don't make a template of
what they say, and a heading that a few pages of a large site share is kept.  Elements whose tag or class names a menu, a header, an advert, a form,
comments and the like are deleted too.  If what is left lies in an article, only that is kept.

An article can hold parts of the template too, such as a request to subscribe.  There a
subtree must recur on ``article_share`` of the host's articles, and headings always stay.  An
article of which that would delete half or more is a copy of others and stays whole.  Character references are decoded, white space becomes single blanks, and
blocks follow each other in page order.  Null and empty pages have an empty text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeseq.llm.arrays import add_columns
from routeseq.sources.paths import stored

_TOKEN = re.compile(
    r"""(?is)<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|object)\b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"""|<[!?/][^>]*>|(?P<text>[^<]+|<)"""
)
_NAMES = re.compile(r"""(?is)(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = set("head nav footer aside form button menu dialog".split())
#: Words in a class, id or role that mark an element as no part of the text.
MARKS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer form login menu modal nav navbar navigation newsletter notice popup promo promoted related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that go with those in the name of an element: ``comment-list`` marks one, ``related-work`` is a subject.
PARTS = set(
    "area bar block body bottom box button buttons consent container content count counter feed field group head holder icon icons inline inner input "
    "item items left link links list main message middle outer overlay panel post posts right row section site slot text thread title top unit "
    "wrap wrapper".split()
)
#: Elements in an article that such names can mark.
FRAMES = set("div ul ol dl li p span table figure".split())
MAIN = {"article", "main"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open paragraph.
BLOCKS = set("address article blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


def left_out(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element is no part of the text, by its tag and names; ``inside`` an article, headers are.

    Ids of headings, and of sections in an article, are made from what they say, so they mark nothing.  In an article a name
    counts as a whole, or if all its words are known from such elements.
    """
    if tag in LEFT_OUT or tag == "header" and not inside:
        return True
    if not attributes or tag in MAIN or tag in ("html", "body"):
        return False
    spoken = tag in HEADINGS or inside and tag == "section"
    names = " ".join(value.strip("\"'") for kind, value in _NAMES.findall(attributes) if not (spoken and kind.lower() == "id"))
    if not inside:
        words = set(re.split(r"[^a-z]+", names.lower()))
        return bool(words & MARKS) or "header" in words
    for name in names.split():
        words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        if name.lower() in MARKS or tag in FRAMES and words & MARKS and words <= MARKS | PARTS:
            return True
    return False


def blocks_of(page: str) -> list[tuple[str, bool, list[int]]]:
    """Each piece of text with whether it is in an article, and the hashes of the elements around it there.

    Hashes of elements in an article are 0 or more, all others are negative.
    """
    pieces: list[tuple[str, bool, list[int]]] = []
    shapes: tuple[list[str], list[str]] = [], []  # tags and texts so far, outside and inside articles, by which subtrees are hashed
    stack: list[tuple[str, bool, bool, int, int]] = []  # tag, left out, in an article, first of shape, first of pieces

    def close() -> None:
        tag, _, inside, first, piece = stack.pop()
        whole = tag in MAIN or tag in HEADINGS if inside else tag in ("html", "body")
        if not whole and tag not in INLINE and piece < len(pieces):
            found = xxhash.xxh64_intdigest("\0".join(shapes[inside][first:])) >> 1
            for _, within, around in pieces[piece:]:
                if within == inside:
                    around.append(found if inside else -1 - found)

    for token in _TOKEN.finditer(page):
        tag = (token["tag"] or "").lower()
        out, inside = (stack[-1][1], stack[-1][2]) if stack else (False, False)
        if token["text"]:
            if not out:
                text = html.unescape(token["text"])
                pieces.append((text, inside, []))
                shapes[inside].append(" ".join(text.split()))
            continue
        if tag and tag not in INLINE and not out:
            pieces.append((" ", inside, []))
        if not tag or tag in EMPTY:
            continue
        if token["close"]:
            if any(open_tag == tag for open_tag, *_ in stack):
                while stack[-1][0] != tag:
                    close()
                close()
            continue
        if tag in BLOCKS and any(open_tag == "p" for open_tag, *_ in stack):
            while stack[-1][0] != "p":
                close()
            close()
            out, inside = (stack[-1][1], stack[-1][2]) if stack else (False, False)
        out, inside = out or left_out(tag, token["attributes"], inside), inside or tag in MAIN
        stack.append((tag, out, inside, len(shapes[inside]), len(pieces)))
        shapes[inside].append(f"<{tag}>")
    while stack:
        close()
    return pieces


def host_of(url: str | None) -> str:
    try:
        return urlsplit((url or "").strip()).hostname or ""
    except ValueError:
        return ""


def extract_text(pages: DataFrame, least_pages: int = 5, least_share: float = 0.3, article_share: float = 0.9) -> DataFrame:
    """``pages`` (``url`` and ``html``) with the main ``text`` of each and no ``html``.

    A column of ``pages`` that is named ``text`` is replaced; all others stay as they are.
    """
    # The page's own columns travel in one, so that their names can't clash with those made here.
    own = [c for c in pages.columns if c != "html"]
    slim = pages.select(F.struct(*own).alias("page"), "url", "html")
    piece = pa.list_(pa.struct([("text", pa.string()), ("around", pa.list_(pa.int64()))]))

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        urls, sources = (batch.column(i).to_pylist() for i in (1, 2))
        hosts, found, mains, hashes, bodies = [host_of(u) for u in urls], [], [], [], []
        for source in sources:
            parts = blocks_of(source or "")
            hashes.append(sorted({h for _, _, around in parts for h in around}))
            bodies.append(xxhash.xxh64_intdigest(" ".join("".join(text for text, *_ in parts).split())) - (1 << 63))
            mains.append(any(inside and text.strip() for text, inside, _ in parts))
            pieces: list[dict] = []
            for text, inside, around in parts:
                if mains[-1] and not inside:
                    # What surrounds an article is no part of it, whether the site repeats it or not.
                    text, around = " ", []
                # Pieces in the same elements are one, which keeps words whole across inline markup.
                if pieces and pieces[-1]["around"] == around:
                    pieces[-1]["text"] += text
                else:
                    pieces.append({"text": text, "around": around})
            found.append(pieces)
        return [pa.array(hosts, pa.string()), pa.array(found, piece), pa.array(mains, pa.bool_()), pa.array(hashes, pa.list_(pa.int64())), pa.array(bodies, pa.int64())]

    added = "host string, pieces array<struct<text string, around array<long>>>, article boolean, subtrees array<long>, body_hash long"
    parsed = stored(add_columns(slim, added, make).drop("html", "url"), "page_pieces")
    different = parsed.select("host", "body_hash", F.explode("subtrees").alias("subtree")).distinct()
    recurring = different.groupBy("host", "subtree").agg(F.count("*").alias("n")).filter(F.col("n") >= least_pages)
    sizes = parsed.select("host", "body_hash", "article").distinct().groupBy("host").agg(F.count("*").alias("pages"), F.count_if("article").alias("articles"))
    wanted = F.when(F.col("subtree") < 0, F.col("pages") * least_share).otherwise(F.col("articles") * article_share)
    template = recurring.join(sizes, "host").filter(F.col("n") >= wanted).groupBy("host").agg(F.collect_set("subtree").alias("template"))
    # A host's template is no longer than a few of its pages.  Once it is stored, its size is known, and page texts need no shuffle to meet it.
    found = parsed.join(stored(template, "page_templates"), "host", "left")

    def joined(pieces: Column) -> Column:
        return F.trim(F.regexp_replace(F.array_join(F.transform(pieces, lambda p: p["text"]), ""), r"(?U)[\s\x1c-\x1f]+", " "))

    kept = joined(F.filter("pieces", lambda p: ~F.arrays_overlap(p["around"], "template")))
    whole = F.col("template").isNull() | F.col("article") & (F.length(kept) * 2 <= F.length(joined(F.col("pieces"))))
    texts = found.select("page", F.when(whole, joined(F.col("pieces"))).otherwise(kept).alias("text"))
    return texts.select(*[F.col("page")[c].alias(c) for c in own if c != "text"], "text")
