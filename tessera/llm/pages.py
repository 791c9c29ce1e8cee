"""Main text of web pages by two passes over their blocks.

The first pass labels blocks by where they stand, link density, length and
stop-word density.  What is too short to tell stays open; the second pass gives
it the label of the nearest decided neighbour in the same region of the page.
Stop words are known of English, German, French and Spanish; on pages in other
languages the other signs decide alone.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.tasks import map_batches
from tessera.sources.tables import load_table

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have in is it of on or that the this to was were will with
als auf das dem den der des die ein eine für ist mit nicht sich und von zu
au avec ce dans de des du elle est et il la le les par pas pour que qui sur un une
con del el en es las lo los no para por se su una y
""".split())

# Elements whose content is never shown as text.
HIDDEN = frozenset("head title script style noscript template svg iframe object select textarea".split())
# Those whose content is no markup.
RAW = frozenset("title script style iframe textarea".split())
# What can stand in a head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# What can't stand in a drawing or a list of options, and ends one that was left open.
OUTSIDE = frozenset("""
article aside blockquote dd div dl dt footer form h1 h2 h3 h4 h5 h6 header li main nav ol p pre section table ul
""".split())
# Elements that hold a page's furniture.
FURNITURE = frozenset("nav header footer aside menu dialog button".split())
# Those whose paragraphs don't belong to the running text if they are links.
LISTED = frozenset("li dd td th ul ol dl".split())
# Elements that hold a page's article.
ARTICLE = frozenset(["article", "main"])
# Words of a class, id or role that mark furniture.
MARKS = frozenset("""
ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
cookies footer header masthead menu nav navbar navigation newsletter notice popup promo related share sidebar
social sponsor sponsored subscribe widget
""".split())
# Elements that don't end a block.
INLINE = frozenset("""
a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong
sub sup time tt u var wbr
""".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

# A quote matters only after an equals sign; one that is never closed is part of a plain value.
VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
TAG = re.compile(rf"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^=>]++|{VALUE})*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(rf"""([^\s/=>]+)\s*({VALUE})""")
# A slash at the end of a tag that belongs to a value without quotes.
BARE_VALUE = re.compile(r"""=\s*[^\s"'=]*/\Z""")
# A class such as "no-sidebar" says what else a page has, not what the element is.
ABOUT_OTHERS = frozenset("has have no not with without hide show".split())


def self_closed(attributes: str) -> bool:
    return attributes.endswith("/") and not BARE_VALUE.search(attributes)


def is_marked(attributes: str) -> bool:
    """Whether a class, id or role names furniture."""
    for name, value in ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            for label in value.lstrip("= \t\r\n\f").strip("\"'").lower().split():
                words = re.split(r"[^a-z]+", label)
                if words[0] not in ABOUT_OTHERS and not MARKS.isdisjoint(words):
                    return True
    return False


def hidden_end(html: str, at: int, name: str, closed: bool) -> int:
    """Where the hidden element ``name``, whose start tag ends at ``at``, ends.

    That is after its end tag.  Without one it is before the end tag of its
    parent, or before an element that can't stand in it.
    """
    if name in RAW and (close := re.compile(rf"</{name}\s*>", re.I).search(html, at)):
        return close.end()
    if closed:
        return at
    inside = [name]  # open elements
    while tag := TAG.search(html, at):
        if inside == ["head"] and html[at:tag.start()].strip():
            return at
        at = tag.end()
        inner = (tag[2] or "").lower()
        if tag[1]:
            if inner not in inside:
                return tag.start()
            while inside.pop() != inner:
                pass
            if not inside:
                return at
        elif inner == "body" or (inner and inside == ["head"] and inner not in IN_HEAD) or (
                name in ("svg", "select") and inner in OUTSIDE and "foreignobject" not in inside):
            return tag.start()
        elif inner in RAW and (close := re.compile(rf"</{inner}\s*>", re.I).search(html, at)):
            at = close.end()
        elif inner and inner not in VOID and not self_closed(tag[3]):
            inside.append(inner)
    return at if inside == ["head"] else len(html)


@dataclass
class Block:
    text: str
    link_share: float
    region: int  # of the enclosing article, or 0
    furniture: bool
    listed: bool  # in a list or table
    form: int  # the form around it, or 0


def blocks_of(html: str) -> list[Block]:
    """The page's non-empty blocks of text in page order.

    A form is furniture unless it is wrapped around the page: around an article,
    or around most of the text.
    """
    blocks, parts, linked = [], [], []
    stack: list[tuple[str, bool, int, int]] = []  # open elements: name, in furniture, region, form
    regions = forms = in_link = at = 0
    marked = False  # whether the paragraph is
    wrappers = set()

    def end_block():
        text = " ".join("".join(parts).split())
        if text:
            links = sum(len(x) for x in " ".join(linked).split())
            shown = len(text.replace(" ", ""))
            name, furniture, region, form = stack[-1] if stack else ("", False, 0, 0)
            blocks.append(Block(text, links / shown, region, furniture or marked, name in LISTED, form))
        parts.clear()
        linked.clear()

    def add(raw: str):
        text = unescape(raw)
        parts.append(text)
        if in_link:
            linked.append(text)

    while tag := TAG.search(html, at):
        add(html[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            end_block()
            marked = marked and name in VOID
        if tag[1]:
            if name == "a":
                in_link = 0
            elif any(open_[0] == name for open_ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name in HIDDEN:
            at = hidden_end(html, at, name, self_closed(tag[3]))
        elif name == "a":
            in_link = 1
        elif name == "p":
            marked = is_marked(tag[3])
        elif name not in VOID and name not in INLINE:
            _, furniture, region, form = stack[-1] if stack else ("", False, 0, 0)
            if name == "form" and not form:
                forms += 1
                form = forms
            if name in ARTICLE and not region:
                regions += 1
                region = regions
                wrappers.add(form)
            stack.append((name, furniture or name in FURNITURE or (name not in ("html", "body") and is_marked(tag[3])), region, form))
    add(html[at:])
    end_block()
    shown = Counter()
    for block in blocks:
        if not block.furniture:
            shown[block.form] += len(block.text)
    for block in blocks:
        block.furniture |= block.form > 0 and block.form not in wrappers and 2 * shown[block.form] <= shown.total()
    return blocks


def stop_words(words: list[str]) -> int:
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words)


def known_language(blocks: list[Block]) -> bool:
    """Whether the page's longer blocks have about as many known stop words as prose has."""
    texts = [words for b in blocks if not b.furniture and b.link_share <= 0.5 and len(words := b.text.lower().split()) >= 10]
    return sum(map(stop_words, texts)) >= 0.15 * sum(map(len, texts))


def first_label(block: Block, known: bool) -> bool | None:
    """True for main text, False for furniture, None where the block is too short to tell.

    Stop words count only if the page's language is ``known``.  In an article,
    only lists of links are furniture, a paragraph may well be one link.
    """
    if block.furniture or (block.link_share > 0.5 and (block.listed or not block.region)):
        return False
    words = block.text.lower().split()
    if len(words) < 10:
        return None
    if block.region or not known:
        return True
    common = stop_words(words) / len(words)
    return True if common >= 0.2 else None if common >= 0.1 else False


def main_text(html: str) -> str:
    """The blocks labelled as main text, joined by one space.

    Open blocks take the label of the nearest decided block of their region,
    the earlier one if two are equally near.  What is dropped from an
    article says nothing about the rest of it.  A region without any decided block is kept if it is an
    article.
    """
    blocks = blocks_of(html)
    known = known_language(blocks)
    labels = [first_label(b, known) for b in blocks]
    kept = []
    last: dict[int, tuple[int, bool]] = {}
    before = []
    for i, (block, label) in enumerate(zip(blocks, labels)):
        before.append(last.get(block.region))
        if label is not None and (label or not block.region):
            last[block.region] = (i, label)
    after: dict[int, tuple[int, bool]] = {}
    for i in range(len(blocks) - 1, -1, -1):
        block, label = blocks[i], labels[i]
        if label is None:
            near = [x for x in (before[i], after.get(block.region)) if x]
            label = min(near, key=lambda x: abs(x[0] - i))[1] if near else block.region > 0
        elif (label or not block.region):
            after[block.region] = (i, label)
        if label:
            kept.append(block.text)
    return " ".join(reversed(kept))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row of ``pages``: its id, url, ``text`` (the main text, or an empty
    string) and ``n_chars``.

    A null page counts as empty.  Broken markup never fails: an unclosed element
    ends with its parent.  Repeated rows give repeated results, an empty table
    gives none, other columns are ignored.
    """

    def convert(batch: pa.RecordBatch) -> dict:
        texts = [main_text(h.as_py() or "") for h in batch.column(2)]
        return {id_col: batch.column(0), url_col: batch.column(1), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64())}

    rows = pages.select(id_col, url_col, html_col)
    kinds = [f.dataType.simpleString() for f in rows.schema]
    return map_batches(rows, convert, f"`{id_col}` {kinds[0]}, `{url_col}` {kinds[1]}, text string, n_chars bigint")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(load_table(spark, root, "pages", PAGES_SCHEMA))
