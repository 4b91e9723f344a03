"""Main text of web pages by minimum-cut labelling.

A page is a row of text blocks. A linear classifier prices each block as content and as
boilerplate from the elements it lies in, its links and its length. These prices are the
capacities to the two ends of a flow network; blocks next to each other, and blocks of the
same parent element, are tied by edges that cost something to cut. The cheapest cut labels
all blocks of the page together.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.textbuffers import slices

HIDDEN = "script style noscript template svg select textarea iframe title".split()
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(HIDDEN)})\b[^>]*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.S | re.I)
_TAGS = {name: re.compile(rf"<(/?){name}\b[^>]*>", re.I) for name in HIDDEN}
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACES = re.compile(r"\s+")
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = set("article aside blockquote body div dl fieldset figure footer form header main nav ol section table ul".split())
MAIN = {"article", "main"}
BOILERPLATE = {"nav", "aside", "footer"}
#: What an element says for (or against) the text in it. Forms may wrap whole pages, and names are chosen freely.
MAIN_SCORE, TEASER_SCORE, FORM_SCORE, NAME_SCORE, BOILERPLATE_SCORE = 3.0, 1.0, -1.0, -2.0, -3.0
#: Whole class names, ids and roles: "has-sidebar" or "article-header" say nothing against their element.
_BAD_NAME = re.compile(r"(?<!\S)(?:ads?|advert\w*|banner|breadcrumbs?|consent|disclaimer|disqus|footer|login|menu|modal|nav|navbar|"
                       r"navigation|notice|popup|promo\w*|repl(?:y|ies)|search|sharing|sidebar|sponsor\w*|subscribe|widget|"
                       r"(?:comments?|cookies?|newsletter|related|share|social)(?:[_-](?:area|banner|bar|box|buttons|form|icons|links|"
                       r"list|notice|posts|section))?|site[_-](?:footer|header|nav))(?!\S)", re.I)
_HEADER_NAME = re.compile(r"(?<!\S)header(?!\S)", re.I)
ADJACENT, SAME_PARENT = 0.4, 0.8


def _hidden_ends(page: str, name: str) -> dict[int, int]:
    """Where each closed element of this name ends, by the place where it starts."""
    ends: dict[int, int] = {}
    opened: list[int] = []
    for m in _TAGS[name].finditer(page):
        if m[1]:
            if opened:
                ends[opened.pop()] = m.end()
        elif not m[0].endswith("/>") and not (opened and name in ("script", "style")):  # these hold no elements
            opened.append(m.start())
    return ends


def _markup(page: str) -> Iterator[tuple[re.Match, int]]:
    """Tags, comments and hidden elements, each with the place where it ends. Of a hidden element
    that is never closed only the tag goes, and the code after it if it is a script or style."""
    ends: dict[str, dict[int, int]] = {}
    end = 0
    while m := _MARKUP.search(page, end):
        end = m.end()
        if m[1]:
            name = m[1].lower()
            if name not in ends:
                ends[name] = _hidden_ends(page, name)
            if m.start() in ends[name]:
                end = ends[name][m.start()]
            elif name in ("script", "style") and not m[0].endswith("/>"):
                after = page.find("<", end)
                end = after if after >= 0 else len(page)
        yield m, end


def page_blocks(page: str) -> tuple[list[str], list[float], list[int]]:
    """The page's text blocks in order, the classifier's score of each (the log-odds of being
    content) and the number of the element that each lies in."""
    texts, scores, parents = [], [], []
    stack: list[tuple[str, float, int]] = [("", 0.0, 0)]  # element, its score, number
    parts: list[str] = []
    linked, links, elements, end = 0, 0, 0, 0

    def close() -> None:
        nonlocal linked
        text = _SPACES.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            _, given, number = stack[-1]
            share = min(1.0, linked / len(text))
            texts.append(text)
            scores.append(given - 3.0 * share + 0.5 * min(4.0, len(text) / 40) - 0.5)
            parents.append(number)
        parts.clear()
        linked = 0

    for m, after in _markup(page):
        if m.start() > end:
            parts.append(page[end: m.start()])
            linked += (m.start() - end) * (links > 0)
        end = after
        name = (m[3] or "").lower()
        if not name:
            if m[1]:
                close()
            continue
        if name in INLINE:
            if name == "a":
                links = max(0, links - 1) if m[2] else 1
            elif name == "br":
                parts.append(" ")
            continue
        close()
        if name not in CONTAINERS:
            continue
        if m[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if depth:
                del stack[depth:]
            continue
        links, elements = 0, elements + 1
        given = stack[-1][1]
        named = " ".join(filter(None, (x for found in _NAMES.findall(m[4]) for x in found)))
        bad = bool(named and _BAD_NAME.search(named))
        around = {element for element, _, _ in stack}
        if name in MAIN:
            # It counts whatever it lies in, unless it may be a comment: named so, or inside another article.
            if given >= 0 or given > BOILERPLATE_SCORE and not bad and "article" not in around:
                given = MAIN_SCORE
            elif not bad and "article" not in around:
                given = TEASER_SCORE  # a teaser, or the article after an unclosed menu: its links decide
        elif name in BOILERPLATE or name == "header" and not around & MAIN:
            given = BOILERPLATE_SCORE
        elif name != "body" and (bad or named and not around & MAIN and _HEADER_NAME.search(named)):
            given = min(given, NAME_SCORE)
        elif name in ("form", "fieldset"):
            given = min(given, FORM_SCORE)
        stack.append((name, given, elements))
    parts.append(page[end:])
    close()
    return texts, scores, parents


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes the cheapest cut leaves on the content side: a node costs its score to cut
    off if that is positive and minus its score to keep if negative, an edge its weight to split."""
    room = list(scores)  # what is left of each node's edge to its end, after flow straight through
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, w in edges:
        near[a][b] = near[a].get(b, 0.0) + w
        near[b][a] = near[b].get(a, 0.0) + w

    def reach() -> tuple[dict[int, int], int]:
        """A tree of shortest paths from nodes that can still send, and the receiver found."""
        came = {v: -1 for v, r in enumerate(room) if r > 1e-9}
        queue = deque(came)
        while queue:
            v = queue.popleft()
            for u, w in near[v].items():
                if w > 1e-9 and u not in came:
                    came[u] = v
                    if room[u] < -1e-9:
                        return came, u
                    queue.append(u)
        return came, -1

    while True:
        came, last = reach()
        if last < 0:
            return [v in came for v in range(len(scores))]
        path = [last]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        flow = min(-room[last], room[path[-1]], *(near[v][u] for u, v in zip(path, path[1:])))
        room[last] += flow
        room[path[-1]] -= flow
        for u, v in zip(path, path[1:]):
            near[v][u] -= flow
            near[u][v] += flow


def main_text(page: str) -> str:
    """The blocks of a page that are content, one on each line."""
    texts, scores, parents = page_blocks(page)
    edges, last = [], {}
    for k, parent in enumerate(parents):
        if k:
            edges.append((k - 1, k, ADJACENT))
        if parent in last:
            edges.append((last[parent], k, SAME_PARENT))
        last[parent] = k
    return "\n".join(t for t, kept in zip(texts, minimum_cut(scores, edges)) if kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points of text) of every page.

    ``pages`` needs page_id, url and html; other columns are ignored. Null and empty pages and
    pages without content give an empty text. Unclosed elements end with their parent. Repeated
    rows are extracted each; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in slices(batch, "html"):
                texts = [main_text(p or "") for p in rows.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()),
                     pa.array(np.array([len(t) for t in texts], np.int64))], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id bigint, url string, text string, n_chars bigint")
