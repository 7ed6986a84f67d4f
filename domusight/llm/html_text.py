"""Extract the main text of web pages with a linear-chain conditional random field.

A page is a chain of leaf blocks, the texts between block-level tags.  Each block is
described by its ancestors (tags and class names) and its text; the model weighs these
features together with the label of the block before.  Viterbi decoding finds the
best labelling of the whole page.  Pages with known main text train the model.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from domusight.llm.common import add_from_text

TRAINING_PAGES = 600  # labelled pages the model learns from
EPOCHS = 8

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|textarea|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|[^<]+|<", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.I)

_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())


class Block(NamedTuple):
    """A text without block-level tags inside, what surrounds it, and the share of it in links."""

    text: str
    around: tuple[str, ...]
    linked: float


def leaf_blocks(page: str) -> list[Block]:
    """The leaf blocks of a page in order; unclosed and stray tags are tolerated."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    links = in_link = 0

    def end_block() -> None:
        nonlocal links, in_link
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            around = tuple(dict.fromkeys(name for _, names in stack for name in names))
            found.append(Block(text, around, min(1.0, links / len(text))))
        parts.clear()
        links = in_link = 0

    for token in _TOKENS.finditer(page):
        tag = token[3]
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                parts.append(token[0])
                links += in_link * len(token[0])
            continue
        tag, closing = tag.lower(), token[2]
        if tag in _INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                parts.append(" ")
            continue
        end_block()
        if closing:
            if any(tag == open_tag for open_tag, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in _VOID:
            if stack and stack[-1][0] == tag and tag in ("p", "li", "td", "th", "tr", "dd", "dt", "option"):
                stack.pop()
            names = re.findall(r"[a-z]+", " ".join(_NAMES.findall(token[4])).lower()) if token[4] else []
            stack.append((tag, (f"<{tag}>", *names)))
    end_block()
    return found


def _features(blocks: list[Block]) -> list[list[str]]:
    made = []
    for k, (text, around, linked) in enumerate(blocks):
        words = text.count(" ") + 1
        made.append([
            "any", *around, f"in {around[-1]}" if around else "bare", f"words {min(words, 64).bit_length()}", f"linked {round(2 * linked)}",
            f"closed {text[-1] in '.!?…。'}", f"mark {text[0] in '©®' or '©' in text}", f"first {k == 0}", f"last {k == len(blocks) - 1}"])
    return made


class Extractor(NamedTuple):
    """Weights of a block being main text: of each feature, and by the labels of neighbours."""

    weights: dict[str, float]
    moves: np.ndarray

    def main_text(self, page: str) -> str:
        """The main blocks, one to a line."""
        blocks = leaf_blocks(page)
        if not blocks:
            return ""
        (ll, lm), (ml, mm) = self.moves.tolist()
        rest, main, back = 0.0, 0.0, []
        for k, features in enumerate(_features(blocks)):
            gain = sum(self.weights.get(f, 0.0) for f in features)
            if k:
                back.append((main + ml > rest + ll, main + mm > rest + lm))
                rest, main = max(rest + ll, main + ml), max(rest + lm, main + mm)
            main += gain
        label = main > rest
        labels = [label]
        for before in reversed(back):
            label = before[label]
            labels.append(label)
        return "\n".join(block.text for block, keep in zip(blocks, reversed(labels)) if keep)


def fit_extractor(pages: Iterable[tuple[str, str]], epochs: int = EPOCHS, rate: float = 0.1, decay: float = 1e-4) -> Extractor:
    """Maximise the likelihood of the labels of ``(html, main text)`` pairs by stochastic gradient steps.

    A block is main text if the main text has it as a line.
    """
    examples, index = [], {}
    for page, main in pages:
        blocks, lines = leaf_blocks(page), set(main.split("\n"))
        if blocks:
            rows = [[index.setdefault(f, len(index)) for f in features] for features in _features(blocks)]
            examples.append((rows, [int(block.text in lines) for block in blocks]))
    weights, moves = np.zeros(len(index)), np.zeros((2, 2))
    order = np.random.default_rng(7)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for at in order.permutation(len(examples)):
            rows, labels = examples[at]
            score = np.exp(np.array([[0.0, np.clip(weights[r].sum(), -30, 30)] for r in rows]))
            move = np.exp(moves)
            ahead, behind = np.ones((len(rows), 2)), np.ones((len(rows), 2))
            for k in range(len(rows)):  # sums over all labellings up to here, and from here on
                ahead[k] = score[k] * (ahead[k - 1] @ move if k else 1)
                ahead[k] /= ahead[k].sum()
            for k in range(len(rows) - 2, -1, -1):
                behind[k] = move @ (score[k + 1] * behind[k + 1])
                behind[k] /= behind[k].sum()
            chance = ahead * behind
            chance /= chance.sum(1, keepdims=True)
            for r, label, p in zip(rows, labels, chance[:, 1]):
                weights[r] += step * (label - p)
            for k in range(1, len(rows)):
                pair = ahead[k - 1][:, None] * move * (score[k] * behind[k])
                moves -= step * pair / pair.sum()
                moves[labels[k - 1], labels[k]] += step
            weights *= 1 - step * decay
            moves *= 1 - step * decay
    return Extractor({f: float(weights[k]) for f, k in index.items()}, moves)


def train_extractor(labelled: DataFrame, max_pages: int = TRAINING_PAGES) -> Extractor:
    """Fit on up to ``max_pages`` rows of ``html`` and ``main_text``, picked by a hash of the page."""
    rows = labelled.where("html is not null").orderBy(F.xxhash64("html"), "html").limit(max_pages).select("html", "main_text").collect()
    return fit_extractor((r["html"], r["main_text"] or "") for r in rows)


def extract_text(pages: DataFrame, extractor: Extractor, name: str = "main_text") -> DataFrame:
    """Replace ``html`` by the main text of each whole page; null and empty pages have an empty one.

    Character references are decoded, white space inside a block becomes one space and
    blocks are joined by line breaks.
    """
    shared = pages.sparkSession.sparkContext.broadcast(extractor)

    def make() -> Callable[[bytes | None], str]:
        main_text = shared.value.main_text
        return lambda page: main_text((page or b"").decode("utf-8", "replace"))

    return add_from_text(pages, make, StructField(name, StringType()), text="html", keep_text=False)


def main_texts(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length for all pages, with a model fitted on labelled ones."""
    found = extract_text(pages.select("page_id", "url", "html"), train_extractor(labelled), "text")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
