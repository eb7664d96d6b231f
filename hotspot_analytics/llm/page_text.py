"""Main text of web pages, without what a site repeats on many of its pages."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.session import written

#: A subtree is part of a site's template if it stands beside at least so many different articles,
#: and beside at least this share of all the articles of the host.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.2

#: Elements that are never part of the article.
FURNITURE = set("nav header footer aside form menu dialog button select textarea template noscript iframe "
                "svg canvas object head".split())
#: Elements whose content is not markup.
RAW = set("script style textarea title".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stand inside a line of text; all others break it into blocks.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
#: Elements that make up the text of an article.
PROSE = set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd td th tr tbody thead table pre blockquote figure figcaption "
            "hr".split())
#: Those of them that hold a single piece of it.
LINES = PROSE - set("ul ol dl table tbody thead".split())
#: Elements that a start tag of the named kind closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words in a class, id or role that name something other than the article.
_OTHER = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|cookies?|consent|"
                    r"notice|sidebar|menu|nav(?:igation|bar)?|breadcrumbs?|footer|comments?|replies|"
                    r"newsletter|subscribe|share|social|related|popup|modal)(?:$|[\s_-])", re.IGNORECASE)
#: A tag ends before the next "<" outside quotes, so that pages full of unclosed tags are read in linear time.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^<>]*+>",
                    re.DOTALL)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


class Element:
    """One element: its kind, blocks of text and children in page order, and a hash of them all."""

    __slots__ = ("tag", "other", "parts", "code")

    def __init__(self, tag: str, other: bool = False):
        self.tag, self.other, self.parts, self.code = tag, other, [], 0


def parse(page: str) -> Element:
    """The page as a tree. Unclosed and stray tags are mended as browsers do, roughly."""
    root = Element("")
    stack, place, unclosed = [root], 0, Counter()

    def leave() -> str:
        tag = stack.pop().tag
        unclosed[tag] -= 1
        return tag

    while place < len(page):
        token = _TOKEN.search(page, place)
        end = token.start() if token else len(page)
        if end > place:
            stack[-1].parts.append(page[place:end])
        if not token:
            break
        place = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            if unclosed[tag]:
                while leave() != tag:
                    pass
            continue
        if tag not in INLINE and stack[-1].tag == "p":
            leave()
        while stack[-1].tag in CLOSES.get(tag, ()):
            leave()
        named = " ".join(filter(None, (x for m in _NAMED.findall(token[3]) for x in m))) if token[3] else ""
        element = Element(tag, tag in FURNITURE or bool(named and tag not in ("body", "html", "main")
                                                        and _OTHER.search(named)))
        stack[-1].parts.append(element)
        if tag in RAW:
            close = re.compile(f"</{tag}", re.IGNORECASE).search(page, place)
            place = close.start() if close else len(page)
            element.other = True
        elif tag not in VOID and not token[3].endswith("/"):
            stack.append(element)
            unclosed[tag] += 1
    return root


def walk(root: Element) -> Iterator[tuple[Element, bool]]:
    """Every element, children first, and whether it lies in an article."""
    todo = [(root, False, False)]
    while todo:
        element, inside, done = todo.pop()
        if done:
            yield element, inside
            continue
        todo.append((element, inside, True))
        below = inside or element.tag in ("article", "main")
        todo.extend((part, below, False) for part in element.parts if isinstance(part, Element))


def hash_subtrees(root: Element) -> None:
    """Give every element a hash of its tag, text and children."""
    for element, _ in walk(root):
        digest = xxhash.xxh3_64(element.tag)
        for part in element.parts:
            digest.update(part.code.to_bytes(8, "little") if isinstance(part, Element)
                          else " ".join(part.split()).encode("utf-8", "surrogatepass"))
        element.code = digest.intdigest()


def removable(root: Element) -> list[int]:
    """Hashes of the subtrees that may belong to a site's template.

    Articles and what encloses them may not, nor may parts of a line, single paragraphs,
    headings and items, nor lists and tables of an article: a copied article and a stock
    phrase are a page's own text.
    """
    holds_article: set[int] = set()
    found = []
    for element, inside in walk(root):
        if element.tag in ("article", "main") or any(
                id(part) in holds_article for part in element.parts if isinstance(part, Element)):
            holds_article.add(id(element))
        elif element.tag and element.tag not in INLINE and element.tag not in (PROSE if inside else LINES):
            found.append(element.code - (1 << 64) if element.code >> 63 else element.code)
    return found


def main_text(root: Element, template: set[int]) -> str:
    """The page's own text, without removed subtrees.

    It is that of its articles, unless the main element has more than twice as much: then the
    articles are teasers. A page with neither gives all its text.
    """
    can_go = template.intersection(removable(root)) if template else template
    tags = {element.tag for element, _ in walk(root) if not element.other}
    main = text_within(root, "main", can_go) if "main" in tags else ""
    if "article" in tags:
        articles = text_within(root, "article", can_go)
        if articles and 2 * len(articles) >= len(main):
            return articles
    return main or text_within(root, "", can_go)


def text_within(root: Element, wanted: str, can_go: set[int]) -> str:
    """Blocks of text inside elements of the wanted kind ("": everywhere), without what can go."""
    blocks, line = [], []

    def close() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            blocks.append(text)

    todo: list = [(root, wanted == "")]
    while todo:
        part, inside = todo.pop()
        if part is None:
            close()
        elif isinstance(part, str):
            if inside:
                line.append(part)
        elif not part.other and (part.code - (1 << 64) if part.code >> 63 else part.code) not in can_go:
            inside = inside or part.tag == wanted
            if part.tag == "br":
                line.append(" ")
            breaks = [(None, False)] if part.tag not in INLINE else []
            todo += [*breaks, *((p, inside) for p in reversed(part.parts)), *breaks]
    close()
    return "\n\n".join(blocks)


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, articles = [], []
        for page in batch.column("html").to_pylist():
            root = parse(page or "")
            hash_subtrees(root)
            codes.append(sorted(set(removable(root))))
            articles.append(xxhash.xxh3_64_intdigest(main_text(root, set()).encode("utf-8", "surrogatepass")) >> 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("page"), batch.column("host"), pa.array(articles, pa.int64()),
             pa.array(codes, pa.list_(pa.int64()))], names=["page", "host", "article", "codes"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist()):
            root = parse(page or "")
            if template:
                hash_subtrees(root)
            texts.append(main_text(root, set(template or ())))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
            names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES,
                      template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """Per page: page_id, url, text (blocks joined by an empty line) and n_chars.

    Every element subtree is hashed and counted per host. One that stands beside at least
    `template_pages` different articles, and `template_share` of all those of the host, belongs to the site's template and is
    deleted, as are elements that HTML or their class name as menus, adverts, forms, notices or comments.
    A null or empty page gives an empty text; pages without a host in their url are one site.
    Rows stay as they come, also with null or repeated ids; other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html", F.xxhash64("url", "html").alias("page"),
                         F.lower(F.coalesce(F.regexp_extract("url", "^[^/]*//([^/?#]*)", 1), F.lit(""))).alias("host"))
    subtrees = written(pages.mapInArrow(_hashes, "page long, host string, article long, codes array<long>"), "subtrees")
    placed = subtrees.select("page", "host", "article", F.explode("codes").alias("code"))
    articles = subtrees.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    template = (placed.select("host", "code", "article").distinct().groupBy("host", "code").count()
                .where(F.col("count") >= template_pages).join(articles, "host")
                .where(F.col("count") >= template_share * F.col("articles")).select("host", "code"))
    repeated = (placed.join(template, ["host", "code"]).groupBy("page")
                .agg(F.collect_set("code").alias("template")))
    return (pages.join(repeated, "page", "left").select("page_id", "url", "html", "template")
            .mapInArrow(_texts, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
