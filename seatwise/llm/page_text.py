"""The main text of web pages, by the template their host fills in.

Every tag and every block of text is a token, told apart by its path of tags.
The tokens of a host that occur equally often on each of its pages form an
equivalence class.  A class that holds enough tags and spans enough pages is a
part of the host's template if it always begins at the same place of the class
around it; its texts, such as menus and imprints, are fixed if they always
follow the same tag of their class.  A container with nothing but fixed texts
is no content.  The others are the slots that pages fill in; all their text is
main text but for what tags and names mark as menus, adverts, forms and the
like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.url_rules import url_host
from seatwise.session import materialize

#: Tags and pages that a class needs to count as part of a template.
CLASS_TAGS, CLASS_PAGES = 3, 5

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*'|["'])*)>|<[!?/][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
_HINT = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Tags that stand inside a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub "
                   "sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is never text of the page, read up to their end tag.
RAW = frozenset("script style title textarea noscript template iframe noembed noframes xmp".split())
#: Tags that are closed by the next tag of their kind, and paragraphs by any block.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
#: Tags that hold a line or paragraph of the container around them.
LINES = SELF_ENDING | frozenset("h1 h2 h3 h4 h5 h6".split())
#: Containers without content of the article.
ASIDE_TAGS = frozenset("nav footer aside button select dialog menu svg canvas object audio video head".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog menu".split())
ASIDE_HINTS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb "
                        "breadcrumbs footer sidebar cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe subscription share "
                        "sharing social related recommended comment comments disqus replies login signup paywall".split())
#: These describe the page outside an article, but the article's own title inside it.
HEADER_HINTS = frozenset("header masthead topbar".split())
MAIN_TAGS = frozenset(("article", "main"))
#: A form around any of these is a frame of the whole page, not a form to fill in.
PAGE_TAGS = MAIN_TAGS | {"h1", "nav", "header", "footer"}


def _is_aside(tag: str, attributes: dict[str, str]) -> bool:
    """Whether the tag is aside whatever it holds."""
    return (tag in ASIDE_TAGS or attributes.get("role", "").lower() in ASIDE_ROLES or "hidden" in attributes
            or attributes.get("aria-hidden") == "true" or "display:none" in attributes.get("style", "").replace(" ", ""))


def _seems_aside(tag: str, attributes: dict[str, str], in_main: bool) -> bool:
    """Whether the tag's names suggest that it is aside, which holds only if no article is in it."""
    if tag in ("html", "body") or tag in MAIN_TAGS:
        return False
    hints = {x.lower() for x in _HINT.findall(f"{attributes.get('class', '')} {attributes.get('id', '')}")}
    return bool(hints & ASIDE_HINTS) or not in_main and (tag == "header" or bool(hints & HEADER_HINTS))


def _hash(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value) - 2**63


class _Container:
    """An open tag; what it holds is known only when the page has been read."""

    __slots__ = ("tag", "place", "parent", "aside", "seems_aside", "in_main", "in_main_tag", "holds", "slot")

    def __init__(self, tag: str, place: int, parent: _Container | None, aside: bool, seems_aside: bool, in_main: bool) -> None:
        self.tag, self.place, self.parent, self.aside, self.seems_aside, self.in_main = tag, place, parent, aside, seems_aside, in_main
        self.in_main_tag = tag == "main" or parent is not None and parent.in_main_tag
        self.holds: set[str] = set()
        self.slot: _Container = parent.slot if parent is not None and tag in LINES else self

    def settle(self) -> None:
        """Decide, after its parent, whether the container is aside."""
        seems = self.seems_aside and not self.holds & MAIN_TAGS or self.tag == "form" and not self.holds
        self.aside = self.aside or seems or self.parent is not None and self.parent.aside


def _token(place: int, content: str, is_tag: bool) -> int:
    """A number for a tag or text at a path of tags; those of tags are odd."""
    return _hash(f"{place} {content}") & -2 | is_tag


class Block(NamedTuple):
    """A text with the container that it stands in."""

    token: int
    text: str
    container: _Container


def read_page(page: str) -> tuple[list[int], list[Block]]:
    """All tokens and the blocks of text of a page, in its order."""
    open_tags = [_Container("", 0, None, False, False, False)]
    containers, tokens, blocks, parts, at, size = [], [], [], [], 0, len(page)

    def end_block() -> None:
        if parts:
            text = "".join(parts)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            parts.clear()
            if text:
                tokens.append(_token(open_tags[-1].place, text, False))
                blocks.append(Block(tokens[-1], text, open_tags[-1]))

    while at < size:
        token = _TOKEN.search(page, at)
        if not token:
            parts.append(page[at:])
            break
        if token.start() > at:
            parts.append(page[at:token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in INLINE or tag == "br":
            continue
        end_block()
        if token[1]:
            if any(x.tag == tag for x in open_tags):
                while open_tags.pop().tag != tag:
                    pass
            continue
        while open_tags[-1].tag == "p" or open_tags[-1].tag == tag and tag in SELF_ENDING:
            open_tags.pop()
        attributes = {name.lower(): a or b or c or "" for name, a, b, c in _ATTRIBUTE.findall(token[3])} if token[3] else {}
        parent = open_tags[-1]
        place = _hash(f"{parent.place}/{tag}")
        tokens.append(_token(place, attributes.get("class", ""), True))
        if tag in RAW:
            close = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
            at = close.start() if close else size
        elif tag not in VOID and not token[3].endswith("/"):
            if tag in PAGE_TAGS:
                for container in reversed(open_tags):
                    if tag in container.holds:  # then all around it know as well
                        break
                    container.holds.add(tag)
            open_tags.append(_Container(tag, place, parent, _is_aside(tag, attributes), _seems_aside(tag, attributes, parent.in_main), parent.in_main or tag in MAIN_TAGS))
            containers.append(open_tags[-1])
    end_block()
    for container in containers:
        container.settle()
    return tokens, blocks


def _token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [read_page(page) for page in batch["html"].to_pylist()]
        # Versions of an article differ in details only, but share its heading and longest paragraph.
        names = [_hash("\n".join([*(x.text for x in blocks if x.container.tag == "h1"), max((x.text for x in blocks), key=len, default="")]))
                 for _, blocks in pages]
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array(names, pa.int64()), pa.array([tokens for tokens, _ in pages], pa.list_(pa.int64()))],
                                         names=["host", "article", "tokens"])


def page_tokens(pages: DataFrame) -> DataFrame:
    """``host``, ``article`` and ``tokens`` of one version of each article on a host.

    Copies of a page, and versions of one article, say nothing about what the
    host's template fixes.
    """
    rows = pages.where("host <> '' and html is not null").select("host", "html")
    return (rows.mapInArrow(_token_batches, "host string, article long, tokens array<long>")
            .groupBy("host", "article").agg(F.min("tokens").alias("tokens")))


def _vector_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[tuple[str, int], list[int]] = {}
        for host, article, tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for token, count in Counter(tokens).items():
                entry = found.setdefault((host, token), [0, 0])
                entry[0] ^= _hash(f"{article} {count}")
                entry[1] += 1
        vectors, pages = (pa.array([x[i] for x in found.values()], pa.int64()) for i in range(2))
        yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in found], pa.string()), pa.array([t for _, t in found], pa.int64()), vectors, pages],
                                         names=["host", "token", "vector", "pages"])


def equivalence_classes(tokens: DataFrame) -> DataFrame:
    """``host`` and its ``classes``: arrays of the tokens that occur equally often on each of its pages.

    A token's occurrence vector, its count on every page of the host, is held
    as one hash that does not depend on the order of pages.
    """
    vectors = (tokens.mapInArrow(_vector_batches, "host string, token long, vector long, pages long")
               .groupBy("host", "token").agg(F.bit_xor("vector").alias("vector"), F.sum("pages").alias("pages"))
               .where(F.col("pages") >= CLASS_PAGES))
    classes = vectors.groupBy("host", "vector").agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    tags = F.size(F.filter("tokens", lambda token: token % 2 != 0))
    return classes.where(tags >= CLASS_TAGS).groupBy("host").agg(F.collect_list("tokens").alias("classes"))


def places_in_template(tokens: list[int], classes: list[list[int]]) -> Iterator[tuple[int, int, int]]:
    """Where a page has the tokens of its host's classes: the class's number, the token and a number for its place.

    A text's place is the last tag of its class before it.  A class, given with
    its number as token, has as place its first token and the last tag of the
    class around it.
    """
    owner = {token: i for i, members in enumerate(classes) for token in members}
    begun: list[list[int]] = []  # class, tokens seen and last tag of the classes that are not complete, innermost last
    for token in tokens:
        i = owner.get(token)
        if i is None:
            continue
        if any(x[0] == i for x in begun):
            while begun[-1][0] != i:  # classes that go on behind this token are not nested in one place
                yield begun[-1][0], begun[-1][0], token
                begun.pop()
        else:
            yield i, i, _hash(f"{token} {begun[-1][2] if begun else 0}")
            begun.append([i, 0, 0])
        if token % 2:
            begun[-1][2] = token
        else:
            yield i, token, begun[-1][2]
        begun[-1][1] += 1
        if begun[-1][1] == len(classes[i]):
            begun.pop()


def _place_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known: dict[str, list[list[int]]] = {}
        found: dict[tuple[str, int, int], list[int]] = {}
        for host, tokens, classes in zip(batch["host"].to_pylist(), batch["tokens"].to_pylist(), batch["classes"], strict=True):
            if host not in known:
                known[host] = classes.as_py()
            for i, token, place in places_in_template(tokens, known[host]):
                entry = found.setdefault((host, known[host][i][0], 0 if token == i else token), [place, place])
                entry[0], entry[1] = min(entry[0], place), max(entry[1], place)
        keys = [pa.array([key[i] for key in found], pa.string() if i == 0 else pa.int64()) for i in range(3)]
        yield pa.RecordBatch.from_arrays([*keys, *(pa.array([x[i] for x in found.values()], pa.int64()) for i in range(2))],
                                         names=["host", "class", "token", "first", "last"])


def host_templates(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``host`` and ``template``: the text tokens that its template fixes.

    Only classes that are nested in one place of the class around them, and
    texts that keep their place in the class, belong to the template.
    """
    tokens = materialize(page_tokens(pages), spark, "page-tokens")
    classes = materialize(equivalence_classes(tokens), spark, "page-classes")
    placed = (tokens.join(classes, "host").select("host", "tokens", "classes")
              .mapInArrow(_place_batches, "host string, class long, token long, first long, last long")
              .groupBy("host", "class", "token").agg((F.min("first") == F.max("last")).alias("fixed")))
    is_class = F.col("token") == 0
    return (placed.groupBy("host", "class").agg(F.bool_and(F.col("fixed") | ~is_class).alias("nested"), F.collect_list(F.when(F.col("fixed") & ~is_class, F.col("token"))).alias("texts"))
            .where("nested").groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("template")))


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The blocks in the page's slots that are not aside, one a line.

    A ``main`` element that holds most of this text holds all of it.
    """
    blocks = read_page(page or "")[1]
    slots = {id(x.container.slot) for x in blocks if x.token not in template}
    blocks = [x for x in blocks if not x.container.aside and id(x.container.slot) in slots]
    inside = [x for x in blocks if x.container.in_main_tag]
    if 2 * sum(len(x.text) for x in inside) > sum(len(x.text) for x in blocks):
        blocks = inside
    return "\n".join(x.text for x in blocks)


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known: dict[str | None, frozenset[int]] = {}
        texts = []
        for host, page, template in zip(batch["host"].to_pylist(), batch["html"], batch["template"], strict=True):
            if host not in known:
                known[host] = frozenset(template.as_py() or ())
            texts.append(main_text(page.as_py(), known[host]))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                         names=["page_id", "url", "text", "n_chars"])


def extract_main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row.

    White space inside a block becomes one space and blocks are joined by one
    line break.  Null html gives an empty text.  Pages without a url, and hosts
    with fewer than five different articles, have no template; what tags and
    names mark as menus and the like is still left out.  Copies of a page count
    once for the template, but repeated rows are extracted each.  Names such as
    ``sidebar`` mark a container as no content only if no article is in it.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), url_host(F.col("url")).alias("host"))
    templates = materialize(host_templates(spark, rows), spark, "templates")
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    return (rows.join(templates, "host", "left").select("page_id", "url", "html", "host", "template")
            .mapInArrow(_text_batches, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long"))
