"""Main text of web pages by two passes of block rules."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about an and are as at be been but by for from had has have he her his i if in is it its not of on or she
that the their they this to was we were which will with would you
aber als am auch auf aus bei bin das dem den der des die ein eine einer es für hat ich im ist mit nach nicht
noch nur sich sie sind so über um und von war wie wird zu zum zur
au aux avec ce ces cette dans de des du elle en est et il je la le les leur lui mais ne nous on ou où par pas
pour qu que qui sa se ses son sont sur un une vous
al como con de del el ella en entre era es esta este ha la las lo los más me mi no nos o para pero por que se
ser si sin sobre su sus también un una y ya
""".split())

#: Elements whose content is never text of the page.
_UNREAD_TAGS = frozenset("noscript template textarea select button svg iframe object title".split())
#: Scripts and styles are no markup inside, and run to the end of the page if nothing closes them.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody
td tfoot th thead tr ul
""".split())
#: Elements that enclose a part of the page.
_SECTION_TAGS = frozenset("article aside details dialog div footer form header main menu nav section".split())
_SIDE_TAGS = frozenset("aside dialog footer form menu nav".split())
_SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?s?|banners?|cookies?|consent|gdpr|"
    r"notices?|alerts?|popups?|modals?|newsletters?|subscribe|sidebars?|navigation|nav|navbar|menus?|breadcrumbs?|"
    r"footers?|comments?|replies|disqus|respond|share|social|related|login|search)(?:$|[\s_-])", re.I)
#: Names that say what an element has, lacks or stands beside, such as ``has-sidebar`` or ``no-comments``.
_ABOUT_NAMES = re.compile(r"\S*\b(?:no|not|has|have|with|without|hide|show)[_-]\S+", re.I)
_COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|replies|disqus|respond)(?:$|[\s_-])", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_SPACE = re.compile(r"[ \t\n\v\f\r]+")

GOOD, BAD, OPEN = 1, -1, 0
#: Why a section is no main text: nothing, its name alone, or its tag or being reader comments.
TEXT, NAMED, SIDE = 0, 1, 2


class Block(NamedTuple):
    text: str
    linked: int  #: characters inside links
    section: int  #: number of the section that holds the block
    side: bool  #: in a menu, footer, sidebar, notice, advert, form or comments
    main: bool  #: in an article or main element


def _unread_ends(tokens: list[re.Match[str]], tags: list[str]) -> dict[int, int]:
    """Which token closes each unread element that is closed at all."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {tag: [] for tag in _UNREAD_TAGS}
    for i, tag in enumerate(tags):
        if tag not in _UNREAD_TAGS:
            continue
        if not tokens[i][2]:
            if tag != "svg" or not tokens[i][4].endswith("/"):
                opened[tag].append(i)
        elif opened[tag]:
            ends[opened[tag].pop()] = i
    return ends


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, white space runs as one space.

    An unread element that nothing closes ends at the next block, or at once if
    its tag ends in a slash; an open menu ends where an article starts.  The
    page's first article is text even within a section whose name says otherwise.
    """
    found: list[Block] = []
    stack: list[tuple[str, int, int, bool]] = [("", 0, TEXT, False)]
    parts: list[str] = []
    linked = sections = at = in_link = resume = 0
    unread = in_article = False
    tokens = [*_TOKEN.finditer(html)]
    tags = [(token[3] or "").lower() for token in tokens]
    ends = _unread_ends(tokens, tags)

    def close() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", "".join(parts)).strip(" ")
        if text:
            _, section, side, main = stack[-1]
            found.append(Block(text, linked, section, side != TEXT, main))
        parts.clear()
        linked = 0

    for i, token in enumerate([*tokens, None]):
        if i < resume:
            continue
        text = "" if unread else unescape(html[at:token.start() if token else len(html)])
        parts.append(text)
        linked += len(text.strip()) if in_link else 0
        if not token:
            break
        at, tag = token.end(), tags[i]
        if tag == "a":
            in_link = not token[2]
        elif tag == "br":
            parts.append(" ")
        elif i in ends:
            at, resume = tokens[ends[i]].end(), ends[i] + 1
        elif tag in _UNREAD_TAGS:
            unread = unread or not (token[2] or token[4].endswith("/"))
        elif tag in _BLOCK_TAGS:
            close()
            unread = False
            in_link = 0
            if tag not in _SECTION_TAGS:
                continue
            if not token[2]:
                article = tag in ("article", "main")
                while article and any(open_tag in ("nav", "menu") for open_tag, *_ in stack):
                    stack.pop()
                _, _, side, main = stack[-1]
                names = _ABOUT_NAMES.sub("", " ".join("".join(x) for x in _NAMES.findall(token[4])))
                if article and side == NAMED and not in_article:
                    side = TEXT
                if tag in _SIDE_TAGS or (tag == "header" and not main) or _COMMENT_NAMES.search(names):
                    side = SIDE
                elif _SIDE_NAMES.search(names):
                    side = max(side, NAMED)
                in_article = in_article or (article and side == TEXT)
                sections += 1
                stack.append((tag, sections, side, main or article))
            elif any(tag == open_tag for open_tag, *_ in stack):
                while stack.pop()[0] != tag:
                    pass
    close()
    return found


def _stop_words(block: Block) -> tuple[int, int]:
    """How many stop words a block has, and how many words."""
    words = block.text.lower().split()
    return sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words), len(words)


def first_pass(found: list[Block], max_links: float, min_stop_words: float, min_chars: int) -> list[int]:
    """Good, bad or still open, by each block alone.

    Links make a block bad outside articles only.  On a page in a language
    without known stop words, long blocks are good by their length.
    """
    counts = [_stop_words(block) for block in found]
    known = sum(stop for stop, _ in counts) >= min_stop_words / 10 * sum(words for _, words in counts)
    return [BAD if block.side or (not block.main and block.linked > max_links * len(block.text)) else
            GOOD if len(block.text) >= min_chars and (stop >= min_stop_words * words or not known) else OPEN
            for block, (stop, words) in zip(found, counts)]


def second_pass(found: list[Block], marks: list[int]) -> list[int]:
    """Give open blocks the mark of the nearest decided ones in their section.

    Where those before and after differ, the nearer one counts, and the good
    one if they are as near.  A section without decided blocks is good within
    an article; elsewhere its blocks look at the whole page, and are good if
    nothing there is.
    """
    def nearest(same: bool) -> list[tuple[int, int]]:
        result = [(1 << 60, OPEN)] * len(found)
        for order in (range(len(found)), range(len(found) - 1, -1, -1)):
            last: dict[int, tuple[int, int]] = {}
            for i in order:
                key = found[i].section if same else 0
                if marks[i] != OPEN:
                    last[key] = (i, marks[i])
                elif key in last:
                    j, mark = last[key]
                    result[i] = min(result[i], (abs(i - j), mark), key=lambda x: (x[0], -x[1]))
        return result

    near, anywhere = nearest(True), nearest(False)
    nothing = GOOD not in marks
    return [mark or near[i][1] or (GOOD if found[i].main or nothing else anywhere[i][1])
            for i, mark in enumerate(marks)]


def main_text(html: str, max_links: float = 0.5, min_stop_words: float = 0.2, min_chars: int = 70) -> str:
    """The main text of one page, blocks joined by newlines."""
    found = blocks(html)
    marks = second_pass(found, first_pass(found, max_links, min_stop_words, min_chars))
    return "\n".join(block.text for block, mark in zip(found, marks) if mark == GOOD)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 max_links: float = 0.5, min_stop_words: float = 0.2, min_chars: int = 70) -> DataFrame:
    """Extract the main text of every page.

    The first pass marks blocks inside menus, headers, footers, sidebars,
    notices, adverts, forms and comments, and blocks outside articles that
    consist mostly of links, as bad; long blocks with enough stop words as good.  Short or
    unusual blocks stay open, and the second pass gives them the mark of their
    nearest decided neighbours.

    Returns one row per page: ``page_id``, ``url`` and ``text``.  NULL or empty
    html gives an empty text; broken markup is read as far as it goes.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [main_text(html or "", max_links, min_stop_words, min_chars) for html in batch["html"]]
            yield batch[["page_id", "url", "text"]]

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).alias("html"))
    schema = rows.select("page_id", "url", F.col("html").cast("string").alias("text")).schema
    return rows.mapInPandas(extract, schema)
