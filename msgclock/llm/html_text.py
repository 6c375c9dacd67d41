"""Main text of web pages by a linear-chain conditional random field.

A page is cut into leaf blocks: stretches of text between the tags that begin or
end a block.  Each block has features of its ancestors (tags, words of their
class and id) and of its text (length, share of links, position).  The field
labels the blocks of a page together, so that a block's neighbours count too,
and the text of the blocks labelled as main text is joined.

It is trained on labelled pages that are composed for it: passages of up to
``SAMPLE_PAGES`` of the given pages are laid out anew, as articles with menus,
headers, sidebars, notices, adverts, forms and reader comments around and within
them, in semantic tags or plain ones.  Every page is decoded whole.

* A null or empty page has the text ''.  Each row gives a result row.
* White space, no-break spaces included, becomes one space; ``<br>`` counts as such.
* Columns other than page_id, url and html are ignored.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import escape
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgclock.sources.tables import read_table

SAMPLE_PAGES = 200
COMPOSED_PAGES = 600
STEPS = 300

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text for readers.
UNSEEN = frozenset("script style head title template noscript iframe svg object".split())


class Block(NamedTuple):
    text: str
    features: tuple[str, ...]


class _Blocks(HTMLParser):
    """Collects the text blocks of a page with the features of their ancestors."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, tuple[str, ...]]] = []
        self.open: Counter[str] = Counter()  # tags and features of the stack
        self.blocks: list[tuple[str, int, frozenset[str]]] = []
        self.text: list[str] = []
        self.linked = self.links = self.unseen = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.linked, frozenset(f for f in self.open if " " in f)))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
            if tag == "body":  # a head that was never closed ends here
                self.stack, self.unseen = [], 0
                self.open.clear()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        names = {w.rstrip("s") or w for key, value in attrs if key in ("class", "id", "role") and value
                 for w in re.findall(r"[a-z]+", value.lower())}
        own = () if tag in INLINE else (f"tag {tag}", *(f"name {w}" for w in names))
        self.stack.append((tag, own))
        self.open.update((tag, *own))
        self.links += tag == "a"
        self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # a slash doesn't close an element

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        if tag not in self.open:
            return
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] == tag:
                for gone, own in self.stack[k:]:
                    for name in (gone, *own):
                        self.open[name] -= 1
                        if not self.open[name]:
                            del self.open[name]
                    self.links -= gone == "a"
                    self.unseen -= gone in UNSEEN
                del self.stack[k:]
                return
            if tag in INLINE and self.stack[k][0] not in INLINE:
                return  # an inline end tag never closes a block

    def parse_marked_section(self, i, report=1):
        """A declaration that HTML doesn't know is markup up to its first ">"."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_data(self, data):
        if not self.unseen:
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


def leaf_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order, with the features that the field uses."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    out, n = [], len(parser.blocks)
    for k, (text, linked, around) in enumerate(parser.blocks):
        words = text.count(" ") + 1
        own = [f"words {min(words.bit_length(), 7)}", f"links {(2 * linked + len(text) - 1) // len(text)}"]
        if text[-1] in ".!?:;\"”»…":
            own.append("ends a sentence")
        if "©" in text:
            own.append("copyright")
        if k == 0 or k == n - 1:
            own.append("first" if k == 0 else "last")
        out.append(Block(text, (*own, *around)))
    return out


# What may stand around the main text, as opening tags; each closes with its own name.
AROUND = {
    "menu": ("<nav>", "<div class='menu'>", "<div class='navbar'>", "<div id='navigation'>", "<div class='breadcrumbs'>"),
    "header": ("<header>", "<div class='header'>", "<div id='masthead'>", "<div class='top-bar'>"),
    "footer": ("<footer>", "<div class='footer'>", "<div id='copyright'>", "<div class='bottom'>"),
    "sidebar": ("<aside>", "<div class='sidebar'>", "<div class='related'>", "<div class='widget'>", "<div class='share social'>"),
    "notice": ("<div class='notice'>", "<div id='cookie-banner'>", "<div class='consent popup'>", "<div role='alert'>",
               "<dialog>", "<div class='message'>"),
    "advert": ("<div class='ad'>", "<div class='ads'>", "<div class='advert'>", "<div class='advertisement'>",
               "<div class='sponsored'>", "<div class='promo'>"),
    "form": ("<form>", "<form class='search'>", "<form class='newsletter'>", "<form id='login'>"),
    "comments": ("<section id='comments'>", "<div class='comments'>", "<div class='comment-list'>",
                 "<div id='discussion'>", "<div class='replies'>", "<div id='disqus'>"),
}
MAIN = ("<article>", "<main>", "<div class='content'>", "<div class='post'>", "<div class='article-body'>",
        "<div class='entry'>", "<div id='story'>", "<section>", "<div>", "<div class='text'>")
PARTS = ("p", "p", "p", "p", "div", "li", "blockquote", "h2", "h3", "td", "pre", "dd", "figcaption")
# Marks a passage of the main text while a training page is composed.
_MARK = "\ue000"


def compose_page(prose: list[str], short: list[str], pick: random.Random) -> str:
    """A labelled page: its main text is what begins with a mark."""
    def around(kind: str) -> str:
        opening = pick.choice(AROUND[kind])
        if kind in ("menu", "header") or (kind in ("sidebar", "footer") and pick.random() < 0.5):
            inner = "<ul>" + "".join(f"<li><a href='#'>{escape(pick.choice(short))}</a></li>"
                                     for _ in range(pick.randint(1, 7))) + "</ul>"
        elif kind == "form":
            inner = f"<label>{escape(pick.choice(short))}</label><input><button>{escape(pick.choice(short))}</button>"
        elif kind == "comments":
            inner = "".join(f"<div><b>{escape(pick.choice(short))}</b><p>{escape(pick.choice(prose))}</p></div>"
                            for _ in range(pick.randint(1, 5)))
        else:
            text = escape(pick.choice(prose if pick.random() < 0.7 else short))
            text = f"&copy; {text}" if kind == "footer" and pick.random() < 0.7 else text
            inner = text if pick.random() < 0.5 else f"<p>{text}</p>"
        return f"{opening}{inner}</{re.match('<([a-z]+)', opening)[1]}>"

    def main() -> Iterator[str]:
        if pick.random() < 0.8:
            yield f"<h1>{_MARK}{escape(pick.choice(prose)[:60])}</h1>"
        for _ in range(pick.randint(1, 9)):
            tag = pick.choice(PARTS)
            text = escape(pick.choice(short if tag in ("h2", "h3") or pick.random() < 0.1 else prose))
            yield f"<{tag}>{_MARK}{text}</{tag}>"
            if pick.random() < 0.12:
                yield around(pick.choice(("advert", "notice", "form", "sidebar")))

    opening = pick.choice(MAIN)
    parts = [around(k) for k in ("header", "menu", "notice", "advert", "sidebar") if pick.random() < 0.5]
    parts.append(f"{opening}{''.join(main())}</{re.match('<([a-z]+)', opening)[1]}>")
    parts += [around(k) for k in ("advert", "sidebar", "comments", "form", "menu", "footer") if pick.random() < 0.5]
    return f"<html><body>{''.join(parts)}</body></html>"


class Field(NamedTuple):
    """Weights for the label 'main text' of each feature, of a page's first label and of changes."""

    weights: dict[str, float]
    bias: float
    change: tuple[tuple[float, float], tuple[float, float]]


def train(pages: list[tuple[list[Block], list[int]]]) -> Field:
    """Fit to labelled pages by gradient steps on the likelihood of their label sequences."""
    names = {f: k for k, f in enumerate(sorted({f for blocks, _ in pages for b in blocks for f in b.features}))}
    n, length = len(pages), max(len(blocks) for blocks, _ in pages)
    gold, real = np.zeros((n, length), int), np.zeros((n, length), bool)
    where, which = [], []
    for i, (blocks, labels) in enumerate(pages):
        gold[i, :len(labels)], real[i, :len(labels)] = labels, True
        for t, block in enumerate(blocks):
            where += [i * length + t] * len(block.features)
            which += [names[f] for f in block.features]
    where, which = np.array(where), np.array(which)
    size = len(names) + 5
    theta, mean, spread = np.zeros(size), np.zeros(size), np.zeros(size)
    both = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (gold[:, :-1][both], gold[:, 1:][both]), 1)
    for step in range(1, STEPS + 1):
        change = theta[-4:].reshape(2, 2)
        score = np.zeros((n, length, 2))
        score[:, :, 1] = (theta[-5] + np.bincount(where, theta[which], n * length)).reshape(n, length)
        ahead, back = score.copy(), np.zeros_like(score)
        for t in range(1, length):
            new = score[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + change, axis=1)
            ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            new = np.logaddexp.reduce(change + (score[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(real[:, t + 1, None], new, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None]
        share = np.exp(ahead[:, :, 1] + back[:, :, 1] - total) * real
        pairs = np.exp(ahead[:, :-1, :, None] + change + (score + back)[:, 1:, None, :] - total[:, :, None, None])
        error = (share - gold * real).ravel()
        slope = np.concatenate([np.bincount(which, error[where], len(names)), [error.sum()],
                                ((pairs * both[:, :, None, None]).sum(axis=(0, 1)) - seen).ravel()]) / n + 1e-3 * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        theta = theta - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    (a, b), (c, d) = theta[-4:].reshape(2, 2).tolist()
    return Field(dict(zip(names, theta.tolist())), float(theta[-5]), ((a, b), (c, d)))


def decode(field: Field, blocks: list[Block]) -> list[int]:
    """The likeliest labels of a page's blocks together (Viterbi)."""
    (stay_out, enter), (leave, stay_in) = field.change
    out = inside = 0.0
    came: list[tuple[int, int]] = []
    for k, block in enumerate(blocks):
        own = field.bias + sum(field.weights.get(f, 0.0) for f in block.features)
        if k:
            from_out, from_in = int(inside + leave > out + stay_out), int(inside + stay_in > out + enter)
            came.append((from_out, from_in))
            out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in)
        inside += own
    labels = [int(inside > out)]
    for step in reversed(came):
        labels.append(step[labels[-1]])
    return labels[::-1][:len(blocks)]


def main_text(field: Field, html: str | None) -> str:
    blocks = leaf_blocks(html)
    return "\n".join(b.text for b, label in zip(blocks, decode(field, blocks)) if label)


def labelled_pages(htmls: list[str | None], seed: int = 1) -> list[tuple[list[Block], list[int]]]:
    """Composed pages with their labels, made of the passages of the given ones."""
    texts = sorted({b.text for html in htmls for b in leaf_blocks(html)} - {""})
    prose = [t for t in texts if t.count(" ") >= 5] or ["A sentence of a few words, for want of others."]
    short = [t for t in texts if t.count(" ") < 3] or ["Home"]
    pick, pages = random.Random(seed), []
    for _ in range(COMPOSED_PAGES):
        blocks = leaf_blocks(compose_page(prose, short, pick))
        pages.append((blocks, [int(b.text.startswith(_MARK)) for b in blocks]))
    return pages


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars."""
    sample = pages.select("page_id", "html").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    field = train(labelled_pages([r.html for r in sample.collect()]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(field, html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


def text_of_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page of the corpus."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))
