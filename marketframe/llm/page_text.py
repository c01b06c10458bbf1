"""Main text of web pages by line-block distribution.

A page's markup is stripped so that every block element gives one line.
Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
and reader comments, known by their element or by its class, are taken out, and
so is everything outside the page's article element if it has one.

A page without such an element may hold menus that nothing names.  There the
lengths of running text, which is text outside links, are summed over a sliding
window of lines.  The sum dives to nothing in a menu and surges where text
begins again; what lies between a surge and the next dive is kept, however
short.  Titles count as running text even if they are links.  Lines without text
and elements taken out are no part of a window, so neither makes a gap.

White space within a line becomes one space and character references are
decoded.  A null, empty or text-free page gives the empty text.  A page is
worked on whole, however long.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_LINES = 3

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select
    summary table tbody tfoot thead tr ul""".split())
SPACED = frozenset("br td th img input button label textarea".split())
BOILERPLATE = frozenset("head nav header footer aside form menu dialog noscript template iframe object svg button select".split())
# Words in an element's class, id or role that mark it as something other than the article.
BOILERPLATE_NAMES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    promoted related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
ARTICLE = ("article", "main")

_PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^<>]*>.*?(?:</\1\s*>|\Z)|<[!?][^<>]*>"
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+[^<>]*+)>""", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements whose id is often made from a title.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TITLED = _HEADINGS | {"section"}
_LINKS = frozenset("a button label option".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _is_boilerplate(tag: str, attributes: str, in_article: bool, mostly_links: Callable[[], bool]) -> bool:
    """Whether the element is something other than the article.

    Within an article a name counts if it is a boilerplate name as a whole,
    or holds one as a word and the element's text is mostly links.  Ids of
    headings and sections do not count there, and elsewhere only as a whole.
    The header of an article holds its title, so it goes only if it is a menu.
    """
    if tag == "header" and in_article:
        return mostly_links()
    if tag in BOILERPLATE:
        return True
    if tag in ("html", "body", *ARTICLE) or "=" not in attributes:
        return False
    found = [(kind.lower(), (a or b or c).lower()) for kind, a, b, c in _NAMES.findall(attributes)]
    names = " ".join(value for kind, value in found if kind != "id" or tag not in _TITLED
                     or not in_article and value in BOILERPLATE_NAMES)
    if BOILERPLATE_NAMES.isdisjoint(re.split(r"[^a-z]+", names)):
        return False
    return not in_article or not BOILERPLATE_NAMES.isdisjoint(names.split()) or mostly_links()


def _mostly_links(tags: list[tuple], texts: list[str], closings: dict[int, int]) -> Callable[[int], bool]:
    """Tells of an opening tag whether links and form fields hold over half of its element's text."""
    lengths = np.array([len("".join(x.split())) for x in texts])
    linked = np.zeros(len(texts) + 1, dtype=np.int64)
    for i, (closing, tag, _) in enumerate(tags):
        if not closing and tag in _LINKS and i in closings:
            linked[i + 1] += 1
            linked[closings[i] + 1] -= 1
    reach = np.concatenate(([0], np.cumsum(lengths)))
    links = np.concatenate(([0], np.cumsum(lengths * (np.cumsum(linked[:-1]) > 0))))

    def tell(i: int) -> bool:
        end = closings.get(i, i) + 1
        return bool(2 * (links[end] - links[i + 1]) > reach[end] - reach[i + 1])

    return tell


def _closings(tags: list[tuple]) -> dict[int, int]:
    """For each opening tag, the number of the tag that closes it."""
    open_: dict[str, list[int]] = {}
    found = {}
    for i, (closing, tag, *_) in enumerate(tags):
        if not closing:
            open_.setdefault(tag, []).append(i)
        elif open_.get(tag):
            found[open_[tag].pop()] = i
    return found


def _running(tags: list[tuple], closings: dict[int, int]) -> np.ndarray:
    """For the text before each tag and after the last, whether it stands outside links or in a title."""
    inside = np.zeros((2, len(tags) + 2), dtype=np.int64)
    for first, last in closings.items():
        kind = 0 if tags[first][1] == "a" else 1 if tags[first][1] in _HEADINGS else None
        if kind is not None:
            inside[kind, first + 1] += 1
            inside[kind, last + 1] -= 1
    links, titles = np.cumsum(inside, axis=1) > 0
    return ~links | titles


def page_lines(page: str) -> tuple[list[str], list[bool]]:
    """The lines with text that are not known for something else, and which of them hold running text.

    All lines of an article element count as running text.
    """
    tags, texts, at = [], [], 0
    for part in _PART.finditer(page):
        tag = (part[3] or "").lower()
        if tag:
            texts.append(page[at:part.start()])
            tags.append((part[2] == "/", tag, part[4]))
        else:
            texts.append(page[at:part.start()])
            tags.append((True, "", ""))
        at = part.end()
    texts.append(page[at:])
    closings = _closings(tags)
    articles = [(i, closings.get(i, len(tags))) for i, (closing, tag, _) in enumerate(tags) if not closing and tag in ARTICLE]
    inside = np.zeros(len(tags) + 2, dtype=np.int64)
    for first, last in articles:
        inside[first + 1] += 1
        inside[last + 1] -= 1
    inside = np.cumsum(inside) > 0
    mostly_links = cache(lambda: _mostly_links(tags, texts, closings))
    running = np.ones(len(texts), dtype=bool) if articles else _running(tags, closings)
    lines, line, runs, run, skip_to = [], [], [], False, -1
    for i, text in enumerate(texts):
        if i > skip_to and (inside[i] or not articles):
            line.append(text)
            run = run or bool(running[i]) and not text.isspace() and text != ""
        if i == len(tags):
            break
        closing, tag, attributes = tags[i]
        if tag in SPACED:
            line.append(" ")
        if tag in BLOCKS:
            lines.append("".join(line))
            runs.append(run)
            line, run = [], False
        if i > skip_to and not closing and tag not in _VOID and _is_boilerplate(
                tag, attributes, bool(articles) and bool(inside[i]), lambda: mostly_links()(i)):
            after = (k for k in range(i + 1, len(tags)) if tags[k][1] in BLOCKS)
            skip_to = closings[i] if i in closings else next(after, len(tags))
            lines.append("".join(line))
            runs.append(run)
            line, run = [], False
    lines.append("".join(line))
    runs.append(run)
    clean = [" ".join(html.unescape(x).split()) for x in lines]
    return [x for x in clean if x], [r for x, r in zip(clean, runs) if x]


def main_text(page: str) -> str:
    """The text between the surges and dives of the page's line-block distribution."""
    lines, running = page_lines(page)
    lengths = np.array([len(x) * r for x, r in zip(lines, running)], dtype=np.int64)
    dive = np.zeros(len(lines) + WINDOW_LINES, dtype=np.int64)
    if len(lines) >= WINDOW_LINES:
        empty = np.flatnonzero(np.convolve(lengths, np.ones(WINDOW_LINES, dtype=np.int64), "valid") == 0)
        dive[empty] += 1
        dive[empty + WINDOW_LINES] -= 1
    return "\n".join(x for x, gone in zip(lines, np.cumsum(dive) > 0) if not gone)


def extract(page: Column) -> Column:
    """The main text of each HTML page in the column."""

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in column], pa.string())

    return texts(page)
