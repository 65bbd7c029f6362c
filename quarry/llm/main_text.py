"""Main text of web pages by two-pass block rules.

A page is cut into blocks at its block-level tags.  The first pass decides what
it can: blocks of menus, forms, adverts, comments and the like are boilerplate
by their place; of the others, link-dense ones are boilerplate, and long ones
are text if they have the stop words of running prose.  Short blocks, and
middling ones with few stop words, stay undecided.  In the second pass they take the label of the nearest decided
blocks on both sides.  Stop words only count on pages in a language that the
list has; elsewhere length and links decide.

A page that marks its article keeps to it: blocks outside are boilerplate, and
blocks inside need no stop words and are text where nothing speaks against it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.common import text_slices

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|math|iframe|object|textarea|select|title)\b(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.I | re.S)
ATTRIBUTE = re.compile(r"([^\s\"'=/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")  # name and value

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a following one of their kind ends.
ENDED_BY_NEXT = frozenset("li dt dd tr td th option p".split())
ASIDE = frozenset("nav footer aside form menu dialog button fieldset".split())
ARTICLE = frozenset(("article", "main"))
# Names of classes, ids and roles that mark boilerplate: as the whole name, or as its first or last part.
MARKS = ("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments commentlist consent cookie "
         "cookies copyright disqus footer login menu modal nav navbar navigation newsletter notice notices pagination popup "
         "promo related recommended respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget")
MARKED = re.compile(r"(?:^|\s)(?!(?:has|no|with|without)[-_])(?:(?:{0})(?=[-_\s]|$)|[^\s]*[-_](?:{0})(?=\s|$))".format("|".join(MARKS.split())), re.I)

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to was were which with you "
    "als am auf aus bei das dass dem den der des die durch ein eine einer er es für hat ich im ist mit nach nicht noch sich sie sind so über und von war wie wird zu zum zur "
    "au aux avec ce ces dans de des du elle en est et il ils la le les leur mais ne nous ont ou par pas plus pour qu que qui sa se ses son sont sur un une vous "
    "al como con del el ella en entre era esta este fue ha hay las lo los más muy no o para pero por se ser si sin sobre su sus también un una y ya".split())

GOOD, BAD, SHORT = "text", "boilerplate", "short"
LONG_BLOCK = 70  # code points from which a block is decided by itself
SURE_BLOCK = 400  # code points from which a lack of stop words is no accident
STOP_SHARE = 0.15
LINK_SHARE = 0.5


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """The main text of every row's whole page.

    Returns ``<id_col>``, the columns ``keep`` and ``blocks``: each block's text,
    with character references decoded and white space runs as one space, and its
    label (``text`` or ``boilerplate``), in page order.  A null or empty page
    has no blocks; repeated rows give their blocks each.
    """
    rows = pages.select(pages[id_col].alias("id"), *(pages[c].alias(f"keep_{c}") for c in keep), pages[html_col].alias("html"))
    kept = [c for c in rows.columns if c != "html"]
    kind = pa.list_(pa.struct([("text", pa.string()), ("label", pa.string())]))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            found = [[{"text": t, "label": l} for t, l in page_blocks(html or "")] for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, kind)], names=[*kept, "blocks"])

    kinds = "".join(f"{c} {rows.schema[c].dataType.simpleString()}, " for c in kept)
    out = rows.mapInArrow(extract, f"{kinds}blocks array<struct<text:string,label:string>>")
    return out.toDF(id_col, *keep, "blocks")


class Block:
    """Text of one block, as it gathers."""

    def __init__(self, aside: bool, in_article: bool):
        self.parts: list[str] = []
        self.linked = 0
        self.aside, self.in_article = aside, in_article
        self.text = ""


def page_blocks(html: str) -> list[tuple[str, str]]:
    """Blocks of a page with their labels."""
    blocks = cut_blocks(html)
    has_article = any(b.in_article and not b.aside for b in blocks)
    by_words = not has_article and stop_words_fit(blocks)
    labels = [first_label(b, has_article, by_words) for b in blocks]
    return list(zip([b.text for b in blocks], settle(blocks, labels, has_article)))


def cut_blocks(html: str) -> list[Block]:
    """Non-empty blocks in page order."""
    blocks: list[Block] = []
    # Open elements: name, whether in boilerplate, whether in an article.
    stack = [("", False, False)]
    block, links, end = Block(False, False), 0, 0

    def close() -> None:
        nonlocal block
        block.text = " ".join(unescape("".join(block.parts)).split())
        if block.text:
            blocks.append(block)
        block = Block(stack[-1][1], stack[-1][2])

    for token in TOKEN.finditer(html):
        if token.start() > end:
            block.parts.append(html[end:token.start()])
            block.linked += (token.start() - end) * bool(links)
        end = token.end()
        if not token[3]:
            continue
        name = token[3].lower()
        if name == "br":
            block.parts.append(" ")
        elif name == "a":
            links = 0 if token[2] else 1
        if name in INLINE and not (token[4] and not token[2] and _marked(token[4])) and all(name != s[0] for s in stack[-1:]):
            continue
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name not in VOID:
            if stack[-1][0] == "p" or name in ENDED_BY_NEXT and stack[-1][0] == name:
                stack.pop()
            _, aside, article = stack[-1]
            article = article or name in ARTICLE
            aside = aside or name in ASIDE or name == "header" and not article or (
                name not in ARTICLE and name not in ("html", "body") and _marked(token[4]))
            stack.append((name, aside, article))
        if name != "br":
            close()
    block.parts.append(html[end:])
    close()
    return blocks


def _marked(attributes: str) -> bool:
    """Whether an element is hidden, or its class, id or role is that of boilerplate."""
    for name, *value in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or name in ("class", "id", "role") and MARKED.search("".join(value)):
            return True
    return False


def stop_words_fit(blocks: list[Block]) -> bool:
    """Whether at least half of the page's long blocks, by length, are prose in a language of the stop words."""
    long = [b for b in blocks if not b.aside and len(b.text) >= LONG_BLOCK and b.linked <= LINK_SHARE * len(b.text)]
    return 2 * sum(len(b.text) for b in long if stop_share(b.text) >= STOP_SHARE) >= sum(len(b.text) for b in long)


def stop_share(text: str) -> float:
    words = text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / max(len(words), 1)


def first_label(block: Block, has_article: bool, by_words: bool) -> str:
    """What a block's place, links, length and stop words say."""
    if block.aside or has_article and not block.in_article:
        return BAD
    size = len(block.text)
    if block.linked > LINK_SHARE * size:
        return BAD if size >= LONG_BLOCK or not has_article else SHORT
    if size < LONG_BLOCK:
        return SHORT
    share = stop_share(block.text) if by_words else 1
    if share >= STOP_SHARE:
        return GOOD
    sentence = share or block.text[-1] in ".!?"  # lists of names and keywords are neither
    return SHORT if sentence and size < SURE_BLOCK else BAD


def settle(blocks: list[Block], labels: list[str], has_article: bool) -> list[str]:
    """Give short blocks the label of the decided blocks around them; where those differ, the nearer one's.

    Blocks that are boilerplate by their place say nothing about what stands
    beside them.  Without decided neighbours a block is text in an article, and
    boilerplate elsewhere.
    """
    counts = [i for i, (b, l) in enumerate(zip(blocks, labels)) if l != SHORT and not b.aside and b.in_article == has_article]
    out, at = list(labels), 0
    for i, label in enumerate(labels):
        while at < len(counts) and counts[at] < i:
            at += 1
        if label == SHORT:
            around = ([counts[at - 1]] if at else []) + ([counts[at]] if at < len(counts) else [])
            nearest = min(around, key=lambda k: (abs(k - i), labels[k] != GOOD), default=None)
            out[i] = labels[nearest] if nearest is not None else GOOD if has_article else BAD
    return out
