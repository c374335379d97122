"""Main text of web pages: a linear-chain conditional random field over the blocks of the page.

A page is cut into leaf blocks, the runs of text between block-level tags. Each block has features
of its ancestors' tags and class names and of its text. The model gives every block a label, in the
article or not, and neighbours influence each other; it is trained on labelled pages by gradient
ascent and decoded by Viterbi's algorithm. Scripts, styles and comments in the markup never reach it.

Defined results for odd input: null or empty html, and a page without an article, give an empty
text; broken markup is read as far as it makes sense; repeated rows each get their own row; other
columns are not carried.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm.html_examples import example_pages
from sortie.llm.text import batches

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
RAW = {t: re.compile(rf"</{t}\s*>|\Z", re.I) for t in ("script", "style", "noscript", "template", "textarea", "select", "svg")}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
SPLIT_INS = {"ins"}  # an inline element that adverts use as a block when it has a class
EPOCHS, RATE, DECAY = 12, 0.5, 1e-4


def page_blocks(page: str | None) -> list[tuple[str, list[str]]]:
    """Text and features of every leaf block that has text."""
    page = page or ""
    blocks: list[tuple[str, list[str]]] = []
    stack: list[tuple[str, list[str], str]] = []  # open elements: name, features and the block they lie in
    held: Counter[str] = Counter()  # features of all open elements
    texts: list[str] = []
    linked = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(texts).split())
        if text:
            own = set(held)
            block = stack[-1][2] if stack else ""
            size = len(text)
            own |= {f"in {block}", f"size {min(7, size.bit_length())}", "linked" if 2 * linked > size else "plain", "stop" if text[-1] in ".!?:;\"'" else "no stop"}
            if text[0] == "©":
                own.add("copyright")
            blocks.append((text, sorted(own)))
        texts.clear()
        linked = 0

    def leave(name: str) -> None:
        """Close the innermost element of that name and all inside it."""
        last = None
        while last != name:
            last, features, _ = stack.pop()
            for f in features:
                held[f] -= 1
                if not held[f]:
                    del held[f]

    while at < len(page):
        m = TAG.search(page, at)
        piece = page[at:m.start() if m else len(page)]
        if piece:
            texts.append(html.unescape(piece) if "&" in piece else piece)
            if "<a>" in held:
                linked += len(piece)
        if not m:
            break
        at = m.end()
        end, name, rest = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not name:
            continue
        name = name.lower()
        if name in RAW and not end:
            at = RAW[name].search(page, at).end()
            continue
        marks = [w for x in NAMES.findall(rest) for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", "".join(x)).lower()) if w] if not end and "=" in rest else []
        if name == "br":
            texts.append(" ")
        elif name not in INLINE or name in SPLIT_INS and (marks or end):
            close()
        if end:
            if f"<{name}>" in held:
                leave(name)
        elif name not in VOID:
            if name in ("p", "li", "td", "tr", "dd", "dt", "option") and any(x[0] == name for x in stack[-3:]):  # left open
                leave(name)
            features = [f"<{name}>", *(f".{w}" for w in marks)]
            held.update(features)
            stack.append((name, features, name if name not in INLINE else stack[-1][2] if stack else ""))
    close()
    return blocks


class BlockModel:
    """Two labels, a weight per feature for the article's, and four for neighbouring labels."""

    def __init__(self):
        self.weights: dict[str, float] = {}
        self.follow = [[0.0, 0.0], [0.0, 0.0]]

    def scores(self, features: list[list[str]]) -> list[float]:
        get = self.weights.get
        return [sum(get(f, 0.0) for f in fs) for fs in features]

    def label(self, features: list[list[str]]) -> list[bool]:
        """The best labels together, by Viterbi's algorithm."""
        best, back = (0.0, 0.0), []
        for k, s in enumerate(self.scores(features)):
            if k:
                a, b = self.follow
                off, on = (best[0] + a[0], best[1] + b[0]), (best[0] + a[1], best[1] + b[1])
                back.append((off[1] > off[0], on[1] > on[0]))
                best = max(off), max(on) + s
            else:
                best = 0.0, s
        out = [best[1] > best[0]] if features else []
        for step in reversed(back):
            out.append(step[out[-1]])
        return out[::-1]

    def train(self, pages: list[tuple[list[list[str]], list[bool]]]) -> BlockModel:
        """Raise the labels' log likelihood page by page, with steps that shrink per weight."""
        spent: dict = {}

        def move(table, key, by: float, name) -> None:
            spent[name] = spent.get(name, 1e-6) + by * by
            table[key] = (table[key] if isinstance(table, list) else table.get(key, 0.0)) * (1 - DECAY) + RATE * by / math.sqrt(spent[name])

        add = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b)))
        for _ in range(EPOCHS):
            for features, labels in pages:
                s, t, n = self.scores(features), self.follow, len(features)
                if not n:
                    continue
                ahead = [(0.0, s[0])]
                for k in range(1, n):
                    a, b = ahead[-1]
                    ahead.append((add(a + t[0][0], b + t[1][0]), add(a + t[0][1], b + t[1][1]) + s[k]))
                behind = [(0.0, 0.0)] * n
                for k in range(n - 2, -1, -1):
                    a, b = behind[k + 1][0], behind[k + 1][1] + s[k + 1]
                    behind[k] = add(t[0][0] + a, t[0][1] + b), add(t[1][0] + a, t[1][1] + b)
                whole = add(*ahead[-1])
                pairs = [[0.0, 0.0], [0.0, 0.0]]
                for k in range(n - 1):
                    for i in (0, 1):
                        for j in (0, 1):
                            pairs[i][j] += (labels[k] == i and labels[k + 1] == j) - math.exp(ahead[k][i] + t[i][j] + j * s[k + 1] + behind[k + 1][j] - whole)
                for k in range(n):
                    miss = labels[k] - math.exp(ahead[k][1] + behind[k][1] - whole)
                    if abs(miss) > 1e-4:
                        for f in features[k]:
                            move(self.weights, f, miss, f)
                for i in (0, 1):
                    for j in (0, 1):
                        move(self.follow[i], j, pairs[i][j], (i, j))
        return self


def trained_model() -> BlockModel:
    """A model of the example pages that come with the library."""
    pages = []
    for page, labels in example_pages():
        features = [f for _, f in page_blocks(page)]
        if len(features) == len(labels):
            pages.append((features, labels))
    return BlockModel().train(pages)


def main_text(page: str | None, model: BlockModel) -> str:
    """The article's blocks in page order, joined by blanks."""
    blocks = page_blocks(page)
    return " ".join(text for (text, _), keep in zip(blocks, model.label([f for _, f in blocks])) if keep)


def extract_text(pages: DataFrame, model: BlockModel, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) of every page."""

    def extract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches(parts, 500):
            texts = [main_text(x, model) for x in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["id", "url", "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")).mapInArrow(
        extract, f"id {kind}, url string, text string, n_chars long").withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"), trained_model())
