"""The main text of web pages, by boosted trees over their elements.

A gradient-boosted classifier gives every block element the odds of belonging to
the article.  The choices are then made for the whole page at once: nothing below
an element that is left out can be taken in again, and an element is only taken
in with its surroundings, so ancestors and descendants never contradict.  The
trees are trained on pages put together from layouts whose parts are known.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamforge.llm.dom import Page, node_features, parse_page
from streamforge.llm.text import slices

#: Parts of a page beside its article: elements, names, and what they hold.
PARTS = """
nav,div,ul        menu nav navbar navigation main-menu topnav pagination breadcrumbs     links
header,div        header masthead site-header top-bar banner page-head                    short links
footer,div        footer site-footer colophon copyright bottom contentinfo                sentence links
aside,div,section sidebar widget side-column right-rail related recommended links-box     sentence links
div,section       cookie-notice consent gdpr alert notice popup modal newsletter           sentence
div,aside,section ad ads advert advertisement sponsored promo banner-ad teaser            sentence
form,div          search-form login signup subscribe-form comment-form                     short
div,section,ol    comments comment-list disqus responses replies reply-thread              paragraphs
div,ul            share social share-buttons follow tags meta author byline                short links
"""
ARTICLE_NAMES = "article content post entry post-content article-body story main-text entry-content main prose".split()


def training_page(seed: int) -> str:
    """An invented page whose article elements carry the attribute ``data-main``."""
    pick = random.Random(seed)

    def sentence(least: int = 4, most: int = 22) -> str:
        words = ["".join(pick.choices("etaoinshrdlu", k=pick.randint(1, 10))) for _ in range(pick.randint(least, most))]
        return " ".join(words).replace(" ", ", ", pick.randint(0, 1)).capitalize() + pick.choice("....?!")

    def prose() -> str:
        text = " ".join(sentence() for _ in range(pick.choice((1, 1, 2, 4, 8))))
        return text.replace(" ", ' <a href="/x">link</a> ', 1) if pick.random() < 0.15 else text

    def named(tag: str, names: list[str], main: bool, inner: str) -> str:
        kind = f' {pick.choice(("class", "class", "id"))}="{pick.choice(names)}"' if names and pick.random() < 0.8 else ""
        return f"<{tag}{kind}{' data-main=1' if main else ''}>{inner}</{tag}>"

    def part(line: str) -> str:
        tags, rest = line.split(None, 1)
        words = rest.split()
        fillings = [w for w in words if w in ("links", "short", "sentence", "paragraphs")]
        tag = pick.choice(tags.split(","))
        inner = ""
        for filling in fillings:
            if filling == "links":
                items = [f'<a href="/{i}">{sentence(1, 3)[:-1]}</a>' for i in range(pick.randint(2, 9))]
                inner += "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if pick.random() < 0.7 else " ".join(items)
            elif filling == "paragraphs":
                inner += "".join(pick.choice(("<p>{}</p>", '<div class="comment">{}</div>')).format(prose()) for _ in range(pick.randint(1, 8)))
            else:
                text = sentence(1, 5) if filling == "short" else " ".join(sentence() for _ in range(pick.randint(1, 3)))
                inner += pick.choice(("<p>{}</p>", "{}", "<div>{}</div>")).format(text)
        # an unnamed plain element would be no different from text of the article
        names = [w for w in words if w not in fillings]
        if tag in ("div", "section", "ul", "ol"):
            return f'<{tag} class="{pick.choice(names)}">{inner}</{tag}>'
        return named(tag, names, False, inner)

    parts = PARTS.strip().splitlines()
    body = [named(pick.choice(("h1", "h1", "h2")), [], True, sentence(2, 12))] if pick.random() < 0.85 else []
    for _ in range(pick.choice((1, 2, 4, 8, 16))):
        kind = pick.random()
        if kind < 0.75:
            body.append(f"<p data-main=1>{prose()}</p>")
        elif kind < 0.82:
            body.append(f"<h2 data-main=1>{sentence(1, 7)[:-1]}</h2>")
        elif kind < 0.88:
            body.append("<ul data-main=1>" + "".join(f"<li data-main=1>{sentence()}</li>" for _ in range(pick.randint(2, 6))) + "</ul>")
        elif kind < 0.92:
            body.append(f"<blockquote data-main=1><p data-main=1>{prose()}</p></blockquote>")
        elif kind < 0.95:
            cells = "".join(f"<td data-main=1>{sentence(1, 4)}</td>" for _ in range(3))
            body.append(f"<table data-main=1><tr data-main=1>{cells}</tr></table>")
        else:
            body.append(part(pick.choice(parts[3:])))
    article = "".join(body)
    if pick.random() < 0.3:
        article = named("div", ARTICLE_NAMES, True, article)
    article = named(pick.choice(("article", "article", "main", "div", "section")), ARTICLE_NAMES, True, article)
    above = [part(x) for x in parts[:6] if pick.random() < 0.5]
    under = [part(x) for x in parts[2:] if pick.random() < 0.5]
    pick.shuffle(above)
    pick.shuffle(under)
    page = "".join([*above, article, *under])
    return f'<div class="{pick.choice(("wrapper", "page", "container", "site"))}">{page}</div>' if pick.random() < 0.4 else page


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays: per tree and node the feature, threshold, left child and value; leaves lead to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of every row of features."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, threshold, left, value in zip(self.feature, self.threshold, self.left, self.value, strict=True):
            at = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                at = left[at] + (rows[every, feature[at]] > threshold[at])
            total += value[at]
        return 2 * total


def train_trees(spark: SparkSession, pages: int = 500, trees: int = 20, depth: int = 5) -> Trees:
    """Boosted trees fitted on the elements of ``pages`` invented pages."""
    rows = []
    for seed in range(pages):
        page = parse_page(training_page(seed))
        rows += [(float(main), Vectors.dense(x)) for main, x in zip(page.main, node_features(page), strict=True)]
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(spark.createDataFrame(rows, ["label", "features"]))
    size = 2 ** (depth + 1)
    feature, left = np.zeros((trees, size), np.int64), np.zeros((trees, size), np.int64)
    threshold, value = np.full((trees, size), np.inf), np.zeros((trees, size))
    for t, (tree, weight) in enumerate(zip(model.trees, model.treeWeights, strict=True)):
        waiting, used = [(tree._call_java("rootNode"), 0)], 1
        while waiting:
            node, i = waiting.pop()
            if node.subtreeDepth() == 0:
                left[t, i], value[t, i] = i, weight * node.prediction()
                continue
            feature[t, i], threshold[t, i], left[t, i] = node.split().featureIndex(), node.split().threshold(), used
            waiting += [(node.leftChild(), used), (node.rightChild(), used + 1)]
            used += 2
    return Trees(feature, threshold, left, value, depth)


def choose_elements(page: Page, odds: np.ndarray) -> list[bool]:
    """Which elements are article, as the most likely consistent choice.

    An element is outside, article or left out.  Below an outside one anything can
    stand, below an article only article or left-out ones, and below a left-out
    one nothing but left-out ones.
    """
    count = len(page.tags)
    # log-likelihood gained by article over the other two, which count 0
    gain = odds.tolist()
    article, outside = gain[:], [0.0] * count
    for i in range(count - 1, 0, -1):
        parent = page.parents[i]
        article[parent] += max(0.0, article[i])
        outside[parent] += max(0.0, article[i], outside[i])
    chosen, open_ = [False] * count, [True] * count
    for i in range(1, count):
        parent = page.parents[i]
        if chosen[parent]:
            chosen[i] = article[i] > 0
            open_[i] = False
        elif open_[parent]:
            chosen[i] = article[i] > 0 and article[i] >= outside[i]
            open_[i] = not chosen[i]
        else:
            open_[i] = False
    return chosen


def chosen_text(page: Page, chosen: list[bool]) -> str:
    """The blocks of the chosen elements, white space single, with an empty line between them."""
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.pieces:
        if chosen[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, trees: Trees, key: str = "page_id", html: str = "html") -> DataFrame:
    """``key`` and ``text``, the article's text, of every row of ``pages``.

    Menus, headers, footers, sidebars, notices, adverts, forms, reader comments,
    scripts and markup are left out.  A null or empty page, or one without an
    article, has the empty text.  Repeated rows and null keys are kept as they are.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", 1 << 20):
            parsed = [parse_page(source or "") for source in batch["html"].to_pylist()]
            odds = trees.odds(np.array([row for page in parsed for row in node_features(page)], dtype=np.float64))
            texts, at = [], 0
            for page in parsed:
                texts.append(chosen_text(page, choose_elements(page, odds[at : at + len(page.tags)])))
                at += len(page.tags)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(texts, pa.string())], ["key", "text"])

    rows = pages.select(F.col(key).alias("key"), F.col(html).alias("html"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, text string"
    return rows.mapInArrow(extracted, schema).withColumnRenamed("key", key)
