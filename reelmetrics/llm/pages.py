"""Main-text extraction from web pages by the consensus of each host.

Pages of a host share a template.  Every page votes for the container that holds its text,
named by the path of tags and classes leading to it with numbers taken out.  The path with
most votes then extracts all pages of the host, which also helps pages where the guess
alone would fail.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.session import reliable_checkpoint

#: The article or main element around the deepest container with this share of the page's text is the main one.
SHARE = 0.7
#: Paths of up to this many hosts are sent to every executor, some 20 MB.
MOST_HOSTS = 200_000

#: Elements without text of the page.  All that a head may hold is among them, so it ends with or without an end tag.
_RAW = "script|template|iframe|svg|textarea|select"
_RAW_IN_HEAD = "|".join(rf"<{name}\b[^>]*>.*?(?:</{name}\s*>|(?=</head\s*>)|\Z)" for name in ("title", "style", "noscript"))
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|{_RAW_IN_HEAD}|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?>"[^"]*"|'[^']*'|[^'">])*+)>|<(/?)([a-z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_CONTAINERS = {"main", "article", "section", "div", "table", "tbody", "tr", "td"}
_DROPPED = {"nav", "footer", "aside", "button", "dialog", "menu"}
_BLOCKS = _CONTAINERS | _DROPPED | {
    "html", "body", "header", "form", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "pre", "blockquote", "figure",
    "figcaption", "hr", "address", "details", "summary", "fieldset", "caption", "thead", "tfoot", "th"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CELL = {"td", "th"}
_ROW = _CELL | {"tr"}
_ROWS = _ROW | {"tbody", "thead", "tfoot", "caption"}
#: Elements without an end tag end where one of these begins, if nothing else encloses it.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": _CELL, "th": _CELL, "tr": _ROW, "tbody": _ROWS, "thead": _ROWS, "tfoot": _ROWS}
_ENCLOSING = dict.fromkeys(_ENDS, {"table"}) | dict.fromkeys(("li", "dt", "dd"), _BLOCKS - {"address", "div", "p"})
#: An end tag closes nothing outside the innermost of these.
_LIMITS = dict.fromkeys(_BLOCKS, _CELL | {"table"}) | dict.fromkeys(_ROWS, {"table"}) | {
    "table": set(), "li": {"ul", "ol", "table"} | _CELL, "p": {"button", "table"} | _CELL}
_NOISE = re.compile(
    r"(?!(?:has|with|without|no|category|tag|layout)[-_])(?:.*[-_])?(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|cookies?|consent|"
    r"disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo|related|replies|share|sharing|"
    r"sidebar|social|sponsor(?:ed)?|subscribe|widget|complementary|contentinfo|dialog|search)(?:[-_].*)?|(?:site|page)[-_]?header|header",
    re.IGNORECASE)
#: Elements that hold text of their own.  Only an advert or a share link is recognised by their class, and nothing by
#: their id, which many sites make from the words of a heading; so they do for sections.
_TEXTS = _HEADINGS | {"p", "li", "dt", "dd", "blockquote", "pre", "figcaption", "caption", "summary"}
_INLINE = {"a", "span", "ins", "small", "em", "strong", "b", "i", "label"}
_ADVERT = re.compile(
    r"(?:.*[-_])?(?:ads?|adverts?|advertisements?|promo|share|sharing|sponsor(?:ed)?)(?:[-_](?:banner|box|btn|button|icon|label|link|slot|text|unit))?",
    re.IGNORECASE)
_TITLE_BAR = re.compile(r"page[-_]?header", re.IGNORECASE)


#: Classes that name the topic of an article rather than a part of the page.
_TOPIC = re.compile(r"(?:category|tag)[-_]", re.IGNORECASE)
#: What stands below an article and can be longer than it.
_APPENDED = re.compile(r"(?:.*[-_])?(?:comments?|disqus|replies|related)(?:[-_].*)?", re.IGNORECASE)


@dataclass
class _Suspect:
    """An element that its class, id or role calls noise; a form is one too.  ``around`` is the next one outside."""

    around: _Suspect | None
    appended: bool
    in_article: bool
    title_bar: bool
    titled: bool = False
    size: int = 0
    kept: bool = True


def _kept(blocks: list[tuple[str, str, _Suspect | None]], suspects: list[_Suspect]) -> list[tuple[str, str]]:
    """The blocks outside ``suspects``, and inside those that hold most of the text and so wrap the article.

    Where an article or main element has text elsewhere, a suspect outside it is noise however long.
    So are comments and related pages, unless the page's title stands inside or the page has no other text.
    """
    if not suspects:
        return [(path, text) for path, text, _ in blocks]
    for suspect in suspects:  # outer ones come first
        suspect.appended = suspect.appended and not suspect.titled or suspect.around is not None and suspect.around.appended
    total, elsewhere = 0, False
    for path, text, suspect in blocks:
        if suspect is None or not suspect.appended:
            total += len(text)
        if suspect is None:
            elsewhere = elsewhere or _in_article(path)
        else:
            suspect.size += len(text)
    for suspect in reversed(suspects):
        if suspect.around is not None:
            suspect.around.size += suspect.size
    for suspect in suspects:
        suspect.kept = (
            (suspect.around is None or suspect.around.kept) and not (suspect.appended and total)
            and (suspect.title_bar and suspect.titled
                 or 2 * suspect.size > total and (suspect.titled or suspect.in_article or not elsewhere)))
    return [(path, text) for path, text, suspect in blocks if suspect is None or suspect.kept]


def _in_article(path: str) -> bool:
    return any(step.split(".")[0] in ("article", "main") for step in path.split(">"))


def _open_element(stack: list[tuple], names: set[str], within: set[str]) -> int:
    """The place of the innermost open element with one of ``names``, 0 if there is none inside the innermost of ``within``."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i][0] in names:
            return i
        if stack[i][0] in within:
            break
    return 0


def _marks(tag: re.Match) -> dict[str, str]:
    return {a[1].lower(): a[2] or a[3] or a[4] or "" for a in _ATTRIBUTE.finditer(tag[4] or tag[7] or "")}


def _noise(name: str, marks: dict[str, str]) -> list[str]:
    """The classes, id and role that call an element noise."""
    classes = marks.get("class", "").split()
    if name in _TEXTS or name in _INLINE:
        return [c for c in classes if _ADVERT.fullmatch(c)]
    ids = [i for i in (marks.get("id", ""),) if name != "section" or not re.search("[-_]", i)]
    return [c for c in (*classes, *ids, marks.get("role", "")) if _NOISE.fullmatch(c)]


def text_blocks(html: str) -> list[tuple[str, str]]:
    """The blocks of text in page order, each with the path of the container it stands in.

    Scripts, styles and everything that markup or a class or id marks as menu, header, footer,
    sidebar, notice, advert, form or comments is left out, but never an article or main element for
    its own class, nor what wraps most of the text or the title.  Tags may be unclosed.
    """
    # Open elements: name, path, whether the text inside is dropped, and the innermost suspect.
    stack: list[tuple[str, str, bool, _Suspect | None]] = [("", "", False, None)]
    blocks: list[tuple[str, str, _Suspect | None]] = []
    suspects: list[_Suspect] = []
    parts: list[str] = []
    # The names of the open elements from an advert within a line on; it ends with its block at the latest.
    advert: list[str] = []

    def add(text: str) -> None:
        if text and not stack[-1][2] and not advert:
            parts.append(unescape(text) if "&" in text else text)

    def flush() -> None:
        if text := " ".join("".join(parts).split()):
            blocks.append((stack[-1][1], text, stack[-1][3]))
        parts.clear()

    at = 0
    for token in _TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        name = (token[3] or token[6] or "").lower()
        if name == "br":
            parts.append(" ")
        if name in _INLINE:
            if token[2] or token[5]:
                if name in advert:
                    del advert[len(advert) - 1 - advert[::-1].index(name):]
            elif advert or _noise(name, _marks(token)):
                advert.append(name)
        if name not in _BLOCKS:
            continue
        advert.clear()
        flush()
        if token[2] or token[5]:
            names = _HEADINGS if name in _HEADINGS else {name}
            if at_open := _open_element(stack, names, _LIMITS[name]):
                del stack[at_open:]
            continue
        if stack[-1][0] == "p" and name != "button":
            stack.pop()
        while name in _ENDS and (ended := _open_element(stack, _ENDS[name], _ENCLOSING[name])):
            del stack[ended:]
        marks = _marks(token)
        _, path, dropped, suspect = stack[-1]
        if name in ("html", "body", "hr"):
            continue
        # A header further inside is that of an article and holds its title.
        dropped = dropped or name in _DROPPED or name == "header" and path == ""
        if name in ("main", "h1"):
            outer = suspect
            while outer is not None and not outer.titled:
                outer.titled = True
                outer = outer.around
        if name not in ("main", "article"):
            noise = _noise(name, marks)
            if noise or name == "form":
                suspect = _Suspect(suspect, any(map(_APPENDED.fullmatch, noise)), _in_article(path), any(map(_TITLE_BAR.fullmatch, noise)))
                suspects.append(suspect)
        if name in _CONTAINERS:
            classes = sorted(c for c in re.sub(r"\d+", "#", marks.get("class", "")).split() if not _TOPIC.match(c))
            path = ">".join((path, ".".join((name, *classes))))
        stack.append((name, path, dropped, suspect))
    add(html[at:])
    flush()
    return _kept(blocks, suspects)


def main_container(blocks: list[tuple[str, str]]) -> str:
    """The path of the container that holds the whole article.

    It is the outermost article or main element around most of the text.  On a page without one
    it is the deepest container around all blocks, since nothing tells which are not the article's.
    """
    held: dict[str, int] = defaultdict(int)
    for path, text in blocks:
        steps = path.split(">")
        for depth in range(1, len(steps) + 1):
            held[">".join(steps[:depth])] += len(text)
    total = held[""]
    deepest = max((path for path, size in held.items() if size >= SHARE * total), key=lambda p: (p.count(">"), held[p], p), default="")
    steps = deepest.split(">")
    for depth, step in enumerate(steps, 1):
        if step.split(".")[0] in ("article", "main"):
            return ">".join(steps[:depth])
    return max((path for path, size in held.items() if size == total), key=lambda p: p.count(">"), default="")


def main_text(html: str, host_path: str | None) -> str:
    """The blocks inside the host's container, or inside the page's own if the page lacks that one."""
    blocks = text_blocks(html)
    for path in (host_path, main_container(blocks)):
        if path is not None and (inside := [text for own, text in blocks if own == path or own.startswith(path + ">")]):
            return "\n\n".join(inside)
    return ""


def host_of(url):
    """The host part of a url column, lower-cased; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    Blocks of text are in page order with an empty line between; inside a block, white space is
    one space.  A null page is empty, and one without text gives an empty text.  Pages without a
    host vote together.  Repeated rows are extracted each; an empty table gives no rows.
    """

    @F.arrow_udf("string")
    def vote(htmls: pa.Array) -> pa.Array:
        blocks = (text_blocks(h.as_py() or "") for h in htmls)
        return pa.array([main_container(b) if b else None for b in blocks], pa.string())

    @F.arrow_udf("string")
    def extract(htmls: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py() or "", p.as_py()) for h, p in zip(htmls, paths)], pa.string())

    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    winners = (
        hosted.select("host", vote("html").alias("path")).where("path is not null")
        .groupBy("host", "path").count()
        .groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))
    )
    # Few hosts, however many pages each: then the pages needn't move.  Else a join splits large hosts.
    winners = reliable_checkpoint(winners)
    winners = F.broadcast(winners) if winners.count() <= MOST_HOSTS else winners
    return hosted.join(winners, "host", "left").select("page_id", "url", extract("html", "path").alias("text"))


def report_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_pages(pages).withColumn("n_chars", F.length("text").cast("long"))
