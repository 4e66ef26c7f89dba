"""The main text of web pages, by deducing each site's template.

Pages of one host share a template. Its traces are tokens (elements, and blocks of text, each with its place in
the page) that occur equally often in each page: they have one occurrence vector. Spark sums a hash of page and count
for every token of a host, so equal sums stand for equal vectors, and tokens with one sum form an equivalence class. A
class is valid if it spans enough pages, however few of its host's, and holds elements. Classes nest: the elements of an
inner one hang in an element of an outer one, and a block belongs to a class if it stands where elements of the class hang.
So each type of page on a host has a template of its own inside that of the host.

What is left are the slots, and they hold the text of a page. The names of elements and classes only sort the slots afterwards:
an advert or a reader's comment fills a slot too, and goes by its name. A heading that many pages share stays where text of the page
follows it. A page without slots of its own keeps what stands in its article or main element.

A template is a table of tokens, so that neither pages nor templates are ever gathered by host. A token on fewer pages than a
class needs goes no further than the first count.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.lineage import materialise

#: Different pages a host needs before its shared blocks count as template.
LEAST_PAGES = 5
#: Template blocks of all hosts that are broadcast at most; beyond that the blocks of each page are joined to them.
SMALL = 200_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|iframe|title)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Elements inside a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter q ruby s samp small span strike strong sub sup time tt u var wbr "
    "math semantics annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot "
    "mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none".split()
)
#: Elements in a line that part words.
_PARTS = frozenset("br mtr mtd annotation annotation-xml".split())
#: What can stand in a head; any other tag ends it.
_HEAD = frozenset("base basefont bgsound link meta noframes".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open element of their kind.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements whose content is no text of the page, up to their end tag. Without one, they hide nothing.
_HIDDEN = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("svg", "template", "object", "noscript")}
_MAIN = frozenset(("article", "main"))
#: Elements that never are surroundings, whatever their names say.
_PAGE = _MAIN | {"html", "body"}
_AROUND = frozenset("nav header footer aside form menu dialog button select textarea fieldset".split())
#: Surroundings that never hold the page itself.
_NEVER_WHOLE = frozenset("nav header footer aside menu button select textarea".split())
#: Where running text stands, and the headings of parts.
_PROSE = ("p/", "h1/", "h2/", "h3/", "h4/", "h5/", "h6/")
_HEADINGS = _PROSE[2:]
#: Whole names in class, id and role of what surrounds an article.
_AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice notices alert sidebar widget "
    "menu nav navbar navigation breadcrumb breadcrumbs header masthead footer contentinfo complementary comment comments "
    "replies respond disqus share sharing social related newsletter subscribe popup modal search "
    "site-header page-header site-footer page-footer main-menu nav-menu main-navigation site-navigation cookie-banner cookie-notice "
    "cookie-consent comment-list comments-area comment-form related-posts share-buttons social-links search-form".split()
)


def _surrounds(tag: str, names: str, inside: bool) -> bool:
    """Whether an element surrounds the text. The header of an article belongs to it."""
    words = set(names.split())
    if tag == "header" and inside:
        return not _AROUND_WORDS.isdisjoint(words - {"header", "page-header"})
    return tag not in _PAGE and (tag in _AROUND or not _AROUND_WORDS.isdisjoint(words))


def blocks(page: str | None) -> tuple[list[tuple[str, bool, str, bool]], list[tuple[str, str]]]:
    """``(text, in main element, place, in surroundings)`` for each block, and ``(name, place)`` of all elements.

    A place is the path of the elements around. An element with a class, id or role is also listed with these names.

    An element around the main or article element is no surrounding, such as a form that wraps the page; nor is the one that holds most
    text where none stands outside. An article inside another is a comment or a teaser by the rules of HTML, so what holds only such
    articles may be one.
    """
    found: list[tuple[str, bool, str, int]] = []
    elements: list[tuple[str, str]] = []
    line: list[str] = []
    stack: list[tuple[str, int, bool, str]] = []  # name, the nearest surrounding it is in, in a main element, path
    top = ("", 0, False, "")
    # Of each surrounding: the one around it, whether it holds a main element, and whether it may be the whole page.
    outer, wraps, may_wrap = [0], [True], [False]

    def close() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            _, near, inside, place = stack[-1] if stack else top
            found.append((text, inside, place, near))
        line.clear()

    at, page, unclosed = 0, page or "", set()
    for token in _TOKEN.finditer(page):
        if token.start() < at:  # inside a hidden element
            continue
        if token.start() > at:
            line.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag in _HIDDEN and not token[2] and not token[4].endswith("/") and tag not in unclosed:
            if end := _HIDDEN[tag].search(page, at):
                at = end.end()
                continue
            unclosed.add(tag)
        if tag in _PARTS:
            line.append(" ")
        if not tag or tag in _INLINE or tag == "br":
            continue
        close()
        if token[2]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        ends = _ENDS.get(tag, {"p"})
        while stack and stack[-1][0] in ends:
            stack.pop()
        if stack and stack[-1][0] == "head" and tag not in _HEAD:
            stack.pop()
        _, near, inside, place = stack[-1] if stack else top
        names = " ".join(m.strip("\"'") for m in _NAMES.findall(token[4])).lower() if token[4] else ""
        elements.append((tag, place))
        if names:
            elements.append((f"{tag} {names}", place))
        if tag == "main" or (tag == "article" and not any(s[0] == "article" for s in stack)):
            around = near
            while not wraps[around]:
                wraps[around] = True
                around = outer[around]
        if tag not in _VOID and not token[4].endswith("/"):
            if _surrounds(tag, names, inside):
                outer.append(near)
                wraps.append(False)
                may_wrap.append(tag not in _NEVER_WHOLE)
                near = len(outer) - 1
            stack.append((tag, near, inside or tag in _MAIN, f"{place}{tag}/"))
    line.append(page[at:])
    close()

    def outside() -> list[bool]:
        kept = [True]
        for around, whole in zip(outer[1:], wraps[1:], strict=True):
            kept.append(whole and kept[around])
        return kept

    kept = outside()
    if not any(kept[near] for *_, near in found):
        held = Counter()
        for text, _, place, near in found:
            while near and place.endswith(_PROSE):
                held[near] += len(text)
                near = outer[near]
        whole = max((k for k in held if may_wrap[k]), key=lambda k: (held[k], -k), default=0)
        while whole:
            wraps[whole] = True
            whole = outer[whole]
        kept = outside()
    return [(text, inside, place, not kept[near]) for text, inside, place, near in found], elements


def main_text(page: str | None, template: Container[int], host: str = "") -> str:
    """The slots of the template that do not surround the text, or else the blocks in a main element, with blank lines between them."""
    found = [(text, inside, place) for text, inside, place, around in blocks(page)[0] if not around]
    slots, follows = [], ""  # from the end: the place of the text below
    for text, _, place in reversed(found):
        own = _key(host, place, text) not in template
        if own or (place.endswith(_HEADINGS) and follows.startswith(place[: place.rindex("h")])):
            slots.append(text)
            follows = place if own else follows
        else:
            follows = ""
    return "\n\n".join(slots[::-1] or [text for text, inside, _ in found if inside])


def _key(*parts: object) -> int:
    return xxhash.xxh64_intdigest("\0".join(map(str, parts))) - 2**63


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per page and distinct token, from ``(host, html, page)``: ``trace`` is a hash of page and count."""
    for batch in batches:
        columns: tuple[list, ...] = ([], [], [], [], [])
        for host, source, page in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
            found, elements = blocks(source.as_py())
            traces: dict[int, int] = {}
            for element, tokens in ((True, Counter(elements)), (False, Counter((text, place) for text, _, place, _ in found))):
                for (token, place), n in tokens.items():
                    trace = traces.get(n) or traces.setdefault(n, _key(page, n))
                    for column, value in zip(columns, (_key(host, place, token), element, place, page, trace), strict=True):
                        column.append(value)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _TOKEN_TYPES, strict=True)], ["token", "element", "place", "page", "trace"])


_TOKEN_TYPES = (pa.int64(), pa.bool_(), pa.string(), pa.int64(), pa.int64())


def _all_tokens(pages: DataFrame) -> DataFrame:
    return pages.select("host", "html", "page").mapInArrow(_tokens, "token long, element boolean, place string, page long, trace long")


def templates(pages: DataFrame) -> DataFrame:
    """``token``: the keys of host, place and text of all blocks in valid classes, from ``(host, html, page)``.

    ``page`` is a hash of host and html. Copies of a page count once, so that a page sent many times does not become a template.
    """
    # A block in a class is on the same pages as the elements there, so only elements need their pages told apart.
    counted = _all_tokens(pages).groupBy("token", "element", "place", F.when(F.col("element"), F.col("page")).alias("page")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("trace").cast("decimal(38,0)")).alias("trace")
    )
    vectors = materialise(
        counted.where(F.col("element") | (F.col("n") >= LEAST_PAGES)).groupBy("token", "element", "place")
        .agg(F.count("page").alias("pages"), F.sum("trace").alias("vector"))
        .where(~F.col("element") | (F.col("pages") >= LEAST_PAGES))
    )
    classes = vectors.where("element").select(F.col("vector").alias("shared"), F.col("place").alias("hangs")).distinct()
    return vectors.where("not element").join(
        classes, (F.col("vector") == F.col("shared")) & F.col("place").startswith(F.col("hangs")), "left_semi"
    ).select("token")


def extract(pages: DataFrame, url: str = "url", page: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text in the column ``name``, in place of any column of that name.

    Character references are decoded and white space in a block is one space. A page without text, or null, gives the
    empty string. Pages without a url form a host of their own. Other columns pass through.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    which = F.xxhash64(host, F.col(page))
    sources = pages.select(host.alias("host"), F.col(page).alias("html"), which.alias("page"))
    template = materialise(templates(sources))
    few = template.limit(SMALL + 1).collect()
    if len(few) <= SMALL:
        known = pages.sparkSession.sparkContext.broadcast(frozenset(row.token for row in few))

        @F.arrow_udf("string")
        def text_of(hosts: pa.Array, sources: pa.Array) -> pa.Array:
            return pa.array([main_text(s.as_py(), known.value, h.as_py()) for h, s in zip(hosts, sources, strict=True)], pa.string())

        return pages.withColumn(name, text_of(host, F.col(page)))

    @F.arrow_udf("string")
    def text_without(hosts: pa.Array, sources: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([main_text(s.as_py(), set(t.as_py() or ()), h.as_py()) for h, s, t in zip(hosts, sources, found, strict=True)], pa.string())

    own = (
        _all_tokens(sources).where("not element").join(template, "token", "left_semi")
        .groupBy(F.col("page").alias("__page")).agg(F.collect_set("token").alias("__template"))
    )
    joined = pages.join(own, which == F.col("__page"), "left")
    return joined.withColumn(name, text_without(host, F.col(page), F.col("__template"))).drop("__page", "__template")
