"""Extracts the main text of web pages with boosted trees over page elements.

Every block element is described by its own and its ancestors' tag and attribute words,
the text and link density of its subtree, its depth and its place among its siblings.
Trees give the log-odds that it is main text.  Decoding then weighs, from the leaves up,
keeping or dropping a whole subtree against deciding child by child, so an element and
its descendants don't contradict each other without strong evidence.

Training pages are composed from the parts of real pages that carry meaning in their
markup (``article``, ``nav``, ``footer``), laid out in many ways with known labels.
"""

from __future__ import annotations

import html
import random
import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.boosting import BoostedTrees, fit_trees
from farelake.llm.samples import labelled_texts
from farelake.llm.storage import others

INLINE = set("a abbr b bdi bdo cite code del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head title script style noscript template svg iframe object button select textarea "
             "canvas audio video".split())
# Tags that leave a head open; any other ends it, as its end tag may be left out.
IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template "
              "title".split())
# Words in tags and attributes that tell main text from the rest; matched as word beginnings.
MAIN_WORDS = "article content entry main post story text body".split()
OTHER_WORDS = ("ad advert aside banner breadcrumb comment cookie foot form head menu nav newsletter "
               "notice popup promo related repl share sidebar social sponsor subscri widget").split()
WORDS = MAIN_WORDS + OTHER_WORDS
MATCHES = [re.compile(r"\b" + w + (r"s?\b" if len(w) < 3 else "")) for w in WORDS]


@lru_cache(maxsize=10_000)
def matches(words: str) -> tuple[float, ...]:
    """1 for each of :data:`WORDS` that an element's words hold, else 0."""
    return tuple(float(m.search(words) is not None) for m in MATCHES)


class Element:
    """A block element: its parent, words, own text runs and subtree counts."""

    def __init__(self, tag: str, words: str, parent: int, depth: int, place: int, label: str):
        self.tag, self.words, self.parent = tag, words, parent
        self.depth, self.place, self.label = depth, place, label
        self.children, self.own, self.chars, self.linked, self.stops, self.size = 0, 0, 0, 0, 0, 1
        self.paragraphs = int(tag == "p")


class Page(HTMLParser):
    """The block elements of a page in order, and its text runs with their elements."""

    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", "", -1, 0, 0, "")]
        self.open, self.hidden, self.links = [0], [], 0
        self.runs: list[tuple[int, list[str]]] = []
        self.fresh = True
        self.feed(source)
        self.close()
        for i in range(len(self.elements) - 1, 0, -1):
            e, up = self.elements[i], self.elements[self.elements[i].parent]
            for name in ("chars", "linked", "stops", "size", "paragraphs"):
                setattr(up, name, getattr(up, name) + getattr(e, name))

    def in_head(self) -> bool:
        """Whether the parser is in a head and in none of its elements."""
        return bool(self.hidden) and set(self.hidden) <= {"head", "html"}

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD and self.in_head():
            self.hidden = []
        if self.hidden or tag in HIDDEN:
            if tag not in VOID:
                if tag == "body":  # an element of the head was never closed
                    self.hidden = []
                else:
                    self.hidden.append(tag)
                    return
        if tag in INLINE or tag in VOID:
            self.links += tag == "a"
            if tag == "br":
                self.handle_data(" ")
            return
        for closed in ({"p"}, {tag} if tag in ("li", "dt", "dd", "tr", "td", "th") else set()):
            if self.elements[self.open[-1]].tag in closed:
                self.open.pop()
        up = self.open[-1]
        named = dict(attrs)
        words = re.sub(r"[^a-z]+", " ", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(
            [tag, *(named.get(a) or "" for a in ("class", "id", "role"))])).lower())
        parent = self.elements[up]
        self.elements.append(Element(tag, words, up, parent.depth + 1, parent.children,
                                     named.get("data-label") or parent.label))
        parent.children += 1
        self.open.append(len(self.elements) - 1)
        self.fresh = True

    def handle_endtag(self, tag):
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[len(self.hidden) - 1 - self.hidden[::-1].index(tag):]
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE or tag in VOID:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.elements[self.open[k]].tag == tag:
                del self.open[k:]
                break
        self.fresh = True

    def handle_data(self, data):
        if self.in_head() and data.strip():
            self.hidden = []
        if self.hidden:
            return
        at = self.open[-1]
        if self.fresh:
            self.runs.append((at, []))
            self.fresh = False
        self.runs[-1][1].append(data)
        e, n = self.elements[at], len(data.strip())
        e.own += n
        e.chars += n
        e.linked += n * (self.links > 0)
        e.stops += data.count(".") + data.count(",")

    def features(self) -> np.ndarray:
        """One row per element."""
        marks, rows, before = [], [], 0
        total = self.elements[0].chars + 1
        for e in self.elements:
            own = matches(e.words)
            up = self.elements[max(e.parent, 0)]
            above = tuple(map(max, *marks[e.parent])) if e.parent >= 0 else (0.0,) * len(own)
            marks.append((own, above))
            rows.append([*own, *above, np.log1p(e.chars), np.log1p(e.chars / e.size),
                         e.linked / (e.chars + 1), e.stops / (e.chars + 1), e.depth, e.place,
                         up.children, e.place / (up.children + 1), e.chars / (up.chars + 1),
                         e.chars / total, before / total, np.log1p(e.paragraphs), np.log1p(e.children)])
            before += e.own
        return np.array(rows)

    def main_text(self, logits: np.ndarray, split: float = 1.0) -> str:
        """Text of the kept elements in page order.

        ``split`` is what it costs an element to decide child by child.
        """
        n = len(self.elements)
        whole, best = logits * [np.log1p(e.own) + 0.5 for e in self.elements], np.zeros(n)
        apart = np.maximum(np.where([e.own > 0 for e in self.elements], whole, 0), 0)
        for i in range(n - 1, -1, -1):
            best[i] = max(0.0, whole[i], apart[i] - split)
            if i:
                up = self.elements[i].parent
                whole[up] += whole[i]
                apart[up] += best[i]
        keep = np.zeros(n, int)  # 1: kept, -1: dropped, 0: by child
        for i, e in enumerate(self.elements):
            settled = keep[e.parent] if e.parent >= 0 else 0
            keep[i] = settled or (1 if best[i] > 0 and best[i] == whole[i] else -1 if best[i] <= 0 else 0)
        texts = (" ".join("".join(parts).split()) for at, parts in self.runs
                 if keep[at] > 0 or keep[at] == 0 and logits[at] > 0)
        return " ".join(t for t in texts if t)


def composed_pages(pages: list[str], layouts: int = 3, seed: int = 1) -> list[Page]:
    """Training pages with known labels, made from the parts of ``pages``.

    Where no page marks its article, the unlinked paragraphs and sentences serve as one.
    """
    draw = random.Random(seed)
    parts: dict[str, list[list[str]]] = {"main": [], "other": []}
    parsed = [Page(source) for source in pages]
    marked = any(re.search("article|main", e.tag) for p in parsed for e in p.elements)

    def is_main(page: Page, at: int, words: str) -> bool:
        if marked:
            return re.search("article|main", words) is not None
        e = page.elements[at]
        return not e.linked and not re.search("nav|footer|aside|header|form", words) and (
            e.tag == "p" or e.stops > 1)

    for page in parsed:
        found: dict[str, list[str]] = {"main": [], "other": []}
        for at, run in page.runs:
            text, words, up = " ".join("".join(run).split()), "", at
            while up > 0:
                words, up = f"{page.elements[up].tag} {words}", page.elements[up].parent
            if text:
                found["main" if is_main(page, at, words) else "other"].append(html.escape(text))
        for kind, texts in found.items():
            if texts:
                parts[kind].append(texts)
    if not parts["main"]:
        return []
    rest = [t for texts in parts["other"] or parts["main"] for t in texts]
    pick = lambda *options: draw.choice(options)

    def short(n: int) -> str:
        return " ".join(draw.choice(rest).split()[:n])

    def links() -> str:
        return "<ul>" + "".join(f"<li><a href='#'>{short(3)}</a></li>" for _ in range(draw.randint(2, 9))) + "</ul>"

    def prose(n: int) -> str:
        return "".join(f"<p>{draw.choice(draw.choice(parts['main']))}</p>" for _ in range(n))

    def box(tag: str, name: str, inside: str, label: str = "other") -> str:
        attribute = f" {pick('class', 'id')}='{name}'" if name else ""
        return f"<{tag}{attribute} data-label='{label}'>{inside}</{tag}>"

    made = []
    for texts in parts["main"] * layouts:
        words = draw.choice(texts).split()
        first = draw.randrange(len(words))
        heading = f"<h1>{' '.join(words[first:first + draw.randint(3, 9)])}</h1>" if draw.random() < 0.7 else ""
        body = "".join(f"<{t}>{x}</{t}>" for x in texts for t in [pick("p", "p", "p", "div", "h2", "li")])
        if draw.random() < 0.3:
            body += box("div", pick("ad", "promo", "share", "related"), short(12))
        main = box(*pick(("article", ""), ("main", ""), ("div", "content"), ("div", "post-body"),
                         ("section", "story"), ("div", "entry-content"), ("div", "article-text")),
                   heading + body, "main")
        top = [box(*pick(("nav", ""), ("div", "menu"), ("div", "navbar")), links()),
               box(*pick(("header", ""), ("div", "header"), ("div", "banner")), short(8)),
               box("div", pick("cookie-notice", "notice", "popup"), f"<p>{short(25)}</p>"),
               box("div", pick("ad", "ads", "advert", "sponsored"), short(15))]
        end = [box(*pick(("aside", ""), ("div", "sidebar"), ("div", "widget")), pick(links(), prose(1))),
               box(*pick(("section", "comments"), ("div", "comments"), ("ul", "comment-list"),
                         ("div", "replies")), prose(draw.randint(1, 6))),
               box(*pick(("form", ""), ("form", "newsletter"), ("div", "subscribe")), f"<label>{short(6)}</label>"),
               box(*pick(("footer", ""), ("div", "footer")), f"&copy; {short(20)}")]
        chosen = lambda boxes: "".join(draw.sample(boxes, draw.randint(0, len(boxes))))
        inner = chosen(top) + main + chosen(end)
        made.append(Page(f"<body>{pick(inner, f'<div id=page>{inner}</div>')}</body>"))
    return made


def main_text_model(pages: DataFrame, sample: int = 400) -> BoostedTrees | None:
    """Fit on layouts composed from ``sample`` different pages; None if none holds a sentence."""
    rows = labelled_texts(pages.select("html", F.lit("page").alias("kind")), "kind", sample, text="html")
    made = composed_pages(rows["page"].to_pylist() if rows else [])
    if not made:
        return None
    x = np.concatenate([p.features() for p in made])
    label = np.array([e.label for p in made for e in p.elements])
    return fit_trees(x[label != ""], (label[label != ""] == "main").astype(float))


def extract_main_text(pages: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``.

    Character references are decoded, white space inside a block becomes one space and
    blocks are joined by one space in page order.  A null or empty page, or one without
    main text, gives an empty text.  Without a model all visible text is kept.  An input
    column named ``text`` is replaced.  An empty table gives an empty result.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def text(sources):
        import pandas as pd
        out: list[str] = []
        for start in range(0, len(sources), 200):
            parsed = [Page(s or "") for s in sources.iloc[start:start + 200]]
            x = np.concatenate([p.features() for p in parsed])
            logits = shared.value.logits(x) if shared.value else np.ones(len(x))
            ends = np.cumsum([len(p.elements) for p in parsed])
            out += [p.main_text(part) for p, part in zip(parsed, np.split(logits, ends[:-1]))]
        return pd.Series(out, dtype=object)

    return pages.select(*[F.col(f"`{c}`") for c in others(pages, "text")], text("html").alias("text"))
