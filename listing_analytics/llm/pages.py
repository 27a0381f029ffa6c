"""Main text of web pages by a vote of each host's pages.

Pages of one host share a layout.  Every page names the innermost container that
holds most of its running text, with the title and lead that may stand before it, as a
path of tags and classes in which numbers are left out.  The path that most pages of a
host name is used for all of them; a page without it uses its own, which is the whole page
if it has no containers.  Menus, headers, footers, sidebars, notices, adverts, forms,
scripts and comments are left out wherever they stand.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.llm.common import broadcast_if_small
from listing_analytics.operators.checkpoints import materialize

#: The path of the page itself, which holds every block.
PAGE = "page"
CONTAINERS = frozenset("html body main article section div td center".split())
#: Elements that start a block of text of their own.
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote table thead tbody tfoot tr th caption figure figcaption hr address "
    "header footer nav aside form fieldset details summary".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
LEFT_OUT = frozenset(
    "head title nav header footer aside button select option dialog menu noscript template iframe object svg canvas".split()
)
#: Words in a class, id or role that mark something other than the article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertisements sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar aside header masthead footer cookie cookies consent notice alert popup modal newsletter subscribe "
    "share sharing social related comment comments disqus replies login search form pagination pager complementary contentinfo".split()
)
#: Marks of what readers wrote, which can be longer than the article.
THREADS = frozenset("comment comments disqus replies".split())
#: Ends of names that say how a marked element is built: share-buttons, header-wrapper.
FORMS = frozenset(
    "area bar block box button buttons container content inner item items left link links list posts articles right section "
    "slot top bottom unit widget widgets wrap wrapper".split()
)
#: Beginnings of names that tell what an element has beside it or inside: has-sidebar.
TRAITS = frozenset("has no not with without".split())
#: Beginnings of names of headers that belong to the article: section-header.
OWN_HEADERS = frozenset("article content entry post section story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose classes colour program code: <span class="comment">.
CODE = frozenset("pre code".split())
#: Elements that an opening tag of the same group ends.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
MOST_OF_TEXT = 0.7
#: Containers nested deeper than this count as part of the one at this depth.
DEEPEST = 200

_PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|xmp)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>|<[a-z][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
WHOLE_PAGE = re.compile(r"^page(>html\.[^>]*)?(>body\.[^>]*)?$")
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


@lru_cache(maxsize=10_000)
def mark(names: str) -> str:
    """The word that marks an element of these names as something other than the article, or an empty string."""
    found = ""
    for name in names.lower().split():
        words = _WORD.findall(name)
        while len(words) > 1 and words[-1] in FORMS:
            words.pop()
        if words and words[-1] == "header" and words[0] in OWN_HEADERS:
            continue
        if words and words[-1] in MARKS and words[0] not in TRAITS:
            found = words[-1]
            if found in THREADS:
                break
    return found


def extract_main_text(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Returns (``id_col``, ``url_col``, ``text``), one row per input row.

    White space inside a block becomes one space; blocks are joined by an empty
    line.  A page without an article (null, empty) has the text "".  Pages
    without a host vote together.
    """
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    source = source.withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit("")))
    votes = source.select("host", "html").mapInArrow(_best_paths, "host string, path string")
    votes = votes.where(~F.col("path").isin("", PAGE)).groupBy("host", "path").count()
    first = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("count"), F.desc(F.length("path")), "path"))
    winners = materialize(votes.withColumn("place", first).where("place = 1").select("host", "path"))
    schema = pages.select(F.col(id_col), F.col(url_col)).schema.add("text", "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, path) for page, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], schema.names)

    return source.join(broadcast_if_small(winners), "host", "left").select("id", "url", "html", "path").mapInArrow(extract, schema)


def _best_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [best_path(text_blocks(page)) for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])


def main_text(page: str, path: str | None) -> str:
    """The page's text under ``path``, or under its own best path where it has no such container."""
    blocks = text_blocks(page)
    if not any(path in containers for containers, _, _ in blocks):
        path = best_path(blocks)
    return "\n\n".join(text for containers, text, _ in blocks if path in containers)


def best_path(blocks: list[tuple[tuple[str, ...], str, int]]) -> str:
    """The innermost container with most of the text that is not in links, or one around it that adds only running text."""
    score: Counter[str] = Counter()
    size: Counter[str] = Counter()
    parents: dict[str, str] = {}
    for containers, text, linked in blocks:
        parents.update(zip(containers[1:], containers))
        for path in set(containers):
            score[path] += max(len(text) - 2 * linked, 0)
            size[path] += len(text)
    most = max(score.values(), default=0)
    best = max((path for path in score if score[path] >= MOST_OF_TEXT * most), key=lambda path: (path.count(">"), score[path], path), default="")
    around = best
    while around in parents and not WHOLE_PAGE.search(parents[around]):
        around = parents[around]
        if size[around] - size[best] > score[around] - score[best]:  # links stand beside the text
            break
        best = around
    return best


def text_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Blocks of text in page order: the paths of the containers around each, its text, and how much of it is linked.

    Marked elements are left out, but for those that hold most of the running text.
    """
    raw: list[tuple[tuple[str, ...], list[tuple[str, int, bool]]]] = []
    open_: list[tuple[str, bool, tuple[str, ...], int]] = [("", False, (PAGE,), 0)]  # tag, left out, paths of containers, marked element
    marked: list[tuple[int, str]] = [(0, "")]  # marked element around it, mark
    parts: list[tuple[str, int, bool]] = []  # text, marked element, linked
    links = code = position = 0

    def end_block() -> None:
        nonlocal parts
        if parts:
            raw.append((open_[-1][2], parts))
            parts = []

    def close(index: int) -> None:
        nonlocal links, code
        if any(entry[0] in BLOCKS for entry in open_[index:]):
            end_block()
        links -= sum(entry[0] == "a" for entry in open_[index:])
        code -= sum(entry[0] in CODE for entry in open_[index:])
        del open_[index:]

    def add(text: str) -> None:
        if text and not open_[-1][1]:
            parts.append((text, open_[-1][3], links > 0))

    for part in _PART.finditer(page):
        add(page[position : part.start()])
        position = part.end()
        tag = (part[3] or "").lower()
        if not tag:
            continue
        if part[2]:
            index = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == tag), 0)
            if index:
                close(index)
            continue
        if tag == "br":
            add(" ")
        if tag in BLOCKS:
            end_block()
            ends = ENDS_OPEN.get(tag, set()) | {"p"}
            index = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] in ends or open_[i][0] in CONTAINERS), 0)
            if index and open_[index][0] in ends:
                close(index)
        if tag in VOID or part[4].endswith("/") and tag not in BLOCKS:
            continue
        names = {key.lower(): a or b or c for key, a, b, c in _NAMES.findall(part[4])} if part[4] else {}
        _, left_out, paths, around = open_[-1]
        word = mark(" ".join(names.values())) if names and tag not in ("html", "body") and not code else ""
        if tag in HEADINGS and word == "header":
            word = ""
        word = word or (tag if tag == "form" else "")  # some pages are one form
        if word:
            marked.append((around, word))
            around = len(marked) - 1
        if tag in CONTAINERS and len(paths) < DEEPEST:
            classes = ".".join(sorted({re.sub(r"\d+", "", name) for name in names.get("class", "").lower().split()} - {""}))
            paths = (*paths, f"{paths[-1]}>{tag}.{classes}")
        links += tag == "a"
        code += tag in CODE
        own_header = tag == "header" and ">article." in paths[-1]  # holds the title
        open_.append((tag, left_out or tag in LEFT_OUT and not own_header, paths, around))
    add(page[position:])
    end_block()
    dropped = _dropped(marked, raw)
    blocks = []
    for paths, parts in raw:
        kept = [(text, linked) for text, element, linked in parts if not dropped[element]]
        text = _SPACE.sub(" ", html.unescape("".join(text for text, _ in kept))).strip()
        if text:
            blocks.append((paths, text, min(sum(len(text) for text, linked in kept if linked), len(text))))
    return blocks


def _dropped(marked: list[tuple[int, str]], raw: list[tuple[tuple[str, ...], list[tuple[str, int, bool]]]]) -> list[bool]:
    """For every marked element, whether it is left out."""
    thread = [False] * len(marked)
    for element, (around, word) in enumerate(marked):
        thread[element] = thread[around] or word in THREADS
    running = [0] * len(marked)
    for _, parts in raw:
        for text, element, linked in parts:
            if not linked and not thread[element]:
                running[element] += len(text.strip())
    for element in range(len(marked) - 1, 0, -1):
        running[marked[element][0]] += running[element]
    dropped = [False] * len(marked)
    for element in range(1, len(marked)):
        most = running[element] > 0 and running[element] >= MOST_OF_TEXT * running[0]
        dropped[element] = dropped[marked[element][0]] or thread[element] or not most
    return dropped
