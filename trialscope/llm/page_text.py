"""The main text of web pages, found by a conditional random field over their blocks of text.

A page is a sequence of blocks: stretches of text between block-level tags. Each block is main text or
not, judged by the elements around it, its text and its neighbours' labels. The field is trained on
labelled pages and the best sequence of labels is found by dynamic programming.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.page_samples import labelled_pages
from trialscope.llm.text import read_table, slices

#: Elements whose text is never shown as part of a page.
HIDDEN = frozenset("script style template noscript title svg math iframe object textarea select datalist canvas audio video head".split())
#: Elements that stand within a line of text, as hidden ones do; all others begin and end a block.
INLINE = HIDDEN - {"head", "title"} | frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr picture".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element of the first kind ends where one of the second begins, if nothing of the third is open in between.
CLOSED_BY = {
    "li": (("li",), ("ul", "ol")), "td": (("td", "th", "tr"), ("table",)), "th": (("td", "th", "tr"), ("table",)), "tr": (("tr",), ("table",)),
    "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "option": (("option",), ("select",)),
}


class Blocks(HTMLParser):
    """Blocks of a page: ``(path, text, link_chars, is_main)``; a path names the open elements, outermost first.

    Tags that are missing or out of place are taken as browsers do: a paragraph ends where another
    block begins, and an end tag without a beginning is ignored.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool | None]] = []
        self.found: list[tuple[tuple[str, ...], str, int, bool]] = []
        self.hidden = self.links = 0
        self.text: list[str] = []
        self.link_chars = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            mark = next((m for _, _, m in reversed(self.open) if m is not None), False)
            self.found.append((tuple(name for _, name, _ in self.open), text, self.link_chars, mark))
        self.text, self.link_chars = [], 0

    def leave(self, at: int) -> None:
        """Close the element at position ``at`` and all inside it."""
        for tag, _, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[at:]

    def close_open(self, tags, within) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                return self.leave(at)
            if self.open[at][0] in within:
                return None

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
            self.close_open(("p",), ("table", "button", "object"))
            if tag == "body":
                self.close_open(("head",), ())
            if tag in CLOSED_BY:
                self.close_open(*CLOSED_BY[tag])
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}".strip()
        mark = True if "data-main" in given else False if "data-other" in given else None
        self.open.append((tag, f"{tag} {names}" if names else tag, mark))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_endtag(self, tag):
        if any(t == tag for t, _, _ in self.open):
            if tag not in INLINE:
                self.end_block()
            self.leave(max(i for i, (t, _, _) in enumerate(self.open) if t == tag))

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.link_chars += len(data.strip())


# --- features --------------------------------------------------------------------------

_PARTS = re.compile("[a-z]+")


@lru_cache(maxsize=20_000)
def path_features(path: tuple[str, ...]) -> tuple[str, ...]:
    """Elements around a block and what they are called; those near it count on their own as well."""
    found = set()
    outer = [p for p in path if p.split(" ")[0] not in INLINE and p not in ("html", "body")]
    for element in outer:
        tag, *names = element.lower().split()
        found.add(f"in {tag}")
        found.update(f"called {part}" for name in names for part in _PARTS.findall(name))
        found.update(f"named {name}" for name in names)
    found.add("parent " + (outer[-1].split()[0].lower() if outer else "none"))
    found.add("around " + (outer[-2].split()[0].lower() if len(outer) > 1 else "none"))
    return tuple(sorted(found))


def text_features(text: str, link_chars: int) -> tuple[str, ...]:
    words = text.count(" ") + 1
    return (
        f"words {min(words, 64).bit_length()}", f"links {4 * min(link_chars, len(text)) // len(text)}", f"ends {text[-1] in '.!?:…»”'}",
        f"commas {min(3, text.count(','))}", f"sign {'©' in text}", "always",
    )


# --- the field -------------------------------------------------------------------------


class BlockField:
    """A linear-chain conditional random field with the labels 0 (other) and 1 (main text)."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights = weights  # how much a feature speaks for main text
        self.steps = steps  # from label to label
        self._paths: dict[tuple[str, ...], float] = {}

    def score(self, path: tuple[str, ...], text: str, link_chars: int) -> float:
        known = self._paths.get(path)
        if known is None:
            known = self._paths[path] = sum(self.weights.get(f, 0.0) for f in path_features(path))
            if len(self._paths) > 50_000:
                self._paths.clear()
        return known + sum(self.weights.get(f, 0.0) for f in text_features(text, link_chars))

    def labels(self, scores: list[float]) -> list[int]:
        """The most probable labels of a page's blocks, by Viterbi's algorithm."""
        (stay, enter), (leave, remain) = self.steps.tolist()
        other, main, back = 0.0, 0.0, []
        for i, score in enumerate(scores):
            if i:
                from_main = (leave + main > stay + other, remain + main > enter + other)
                back.append(from_main)
                other, main = (max(leave + main, stay + other), max(remain + main, enter + other))
            main += score
        label = int(main > other)
        out = [label]
        for from_main in reversed(back):
            label = int(from_main[label])
            out.append(label)
        return out[::-1] if scores else []


def train(pages: list[str], rounds: int = 120, rate: float = 0.3, decay: float = 2e-4) -> BlockField:
    """Weights that make the labels of ``pages`` most probable, by gradient steps over all of them at once."""
    sequences = [b for b in (Blocks(p).found for p in pages) if b]
    longest = max(map(len, sequences))
    index: dict[str, int] = {}
    feature, owner = [], []
    labels, real = np.zeros((len(sequences), longest), int), np.zeros((len(sequences), longest), bool)
    for i, blocks in enumerate(sequences):
        for t, (path, text, link_chars, mark) in enumerate(blocks):
            labels[i, t], real[i, t] = mark, True
            for f in (*path_features(path), *text_features(text, link_chars)):
                feature.append(index.setdefault(f, len(index)))
                owner.append(i * longest + t)
    feature, owner = np.array(feature), np.array(owner)
    both = real[:, 1:]
    seen = np.array([[(both & (labels[:, :-1] == a) & (labels[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    weights, steps = np.zeros(len(index)), np.zeros((2, 2))
    speed, step_speed = np.zeros(len(index)), np.zeros((2, 2))
    for _ in range(rounds):
        unary = np.zeros((len(sequences), longest, 2))
        unary[..., 1] = np.bincount(owner, weights[feature], minlength=real.size).reshape(real.shape)
        unary[~real] = 0
        ahead, behind = unary.copy(), np.zeros_like(unary)
        for t in range(1, longest):
            before = ahead[:, t - 1]
            arrived = np.logaddexp(before[:, :1] + steps[0], before[:, 1:] + steps[1])
            ahead[:, t] += np.where(real[:, t, None], arrived, 0)
        for t in range(longest - 2, -1, -1):
            after = unary[:, t + 1] + behind[:, t + 1]
            onward = np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1])
            behind[:, t] = np.where(real[:, t + 1, None], onward, 0)
        total = np.logaddexp(ahead[..., 0] + behind[..., 0], ahead[..., 1] + behind[..., 1])
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total)
        pair = np.exp(ahead[:, :-1, :, None] + steps + (unary + behind)[:, 1:, None, :] - total[:, 1:, None, None]) * both[..., None, None]
        gradient = np.bincount(feature, ((labels - chance) * real).ravel()[owner], minlength=len(index)) / len(sequences) - decay * weights
        step_gradient = (seen - pair.sum(axis=(0, 1))) / len(sequences)
        speed, step_speed = speed + gradient**2, step_speed + step_gradient**2
        weights += rate * gradient / np.sqrt(speed + 1e-12)
        steps += rate * step_gradient / np.sqrt(step_speed + 1e-12)
    return BlockField({f: float(weights[i]) for f, i in index.items()}, steps)


def main_text(html: str | None, field: BlockField) -> str:
    """Blocks of main text in page order, one a line."""
    blocks = Blocks(html or "").found
    labels = field.labels([field.score(*b[:3]) for b in blocks])
    return "\n".join(text for (_, text, _, _), label in zip(blocks, labels) if label)


def extract_text(pages: DataFrame, html: str = "html", field: BlockField | None = None) -> DataFrame:
    """``pages`` with their main ``text`` in place of the markup, and its length ``n_chars``.

    Null and empty pages, and pages without main text, have an empty text. Columns of ``pages`` with
    the names of the results are replaced. Rows are independent: repeated ones give equal results.
    """
    model = pages.sparkSession.sparkContext.broadcast(field or train(labelled_pages()))

    @F.pandas_udf("string")
    def texts(batches: pd.Series) -> pd.Series:
        return batches.map(lambda page: main_text(page, model.value))

    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    found = pages.select(*kept, texts(F.col(html)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
