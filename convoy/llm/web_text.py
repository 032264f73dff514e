"""The main text of web pages: flat text blocks, classified by a decision tree.

A page becomes a row of text blocks.  What counts for a block is its number of
words and its link density, those of its neighbours, and whether it lies in a
part of the page that is marked as an article or as something beside it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A comment or declaration, or a tag with its name and attributes.  Quoted values may hold ">".
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template svg math iframe object canvas head title textarea select option button".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
BESIDE = frozenset("nav footer aside form menu dialog header".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words of class and id values that mark what stands beside an article.
BESIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|nav\w*|menu|sidebar|breadcrumbs?|footer|comments?|reply|replies|disqus|share|sharing|social|related|newsletter|subscribe|login|signup)(?:$|[\s_-])",
    re.I,
)
#: Parts of class values that say what a page has or lacks or is about, not what an element is.
LAYOUT = re.compile(
    r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-][^\s_-]+|(?:^|(?<=\s))(?:category|tag|topic|section|format|type|status)[_-]\S+|(?:^|(?<=\s))\S+[_-](?:open|closed|enabled|disabled)(?!\S)",
    re.I,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Labelled blocks: words and link density of the block, of the one before and of the one after; where it lies
#: (1 in an article, -1 beside it, 0 unmarked); 1 for main text.  Made up from typical page layouts.
LABELLED = """
 1 1.0   0 0.0   1 1.0  -1 0
 2 1.0   1 1.0   3 1.0  -1 0
 9 0.0   2 1.0   8 0.0  -1 0
60 0.0  40 0.0  30 0.0  -1 0
35 0.1   5 1.0  50 0.0  -1 0
12 0.2  80 0.0   0 0.0  -1 0
 4 0.0  90 0.0   6 0.5  -1 0
 7 0.0   3 1.0  45 0.0   1 1
 1 0.0  30 0.0  20 0.0   1 1
 3 0.0  12 0.0   1 0.0   1 1
80 0.0   7 0.0  60 0.0   1 1
50 0.1  60 0.0  12 0.0   1 1
15 0.3  70 0.0  40 0.1   1 1
 9 0.0   9 0.0   8 0.0   1 1
 2 0.0   0 0.0   0 0.0   1 1
 6 0.5  40 0.0  30 0.0   1 1
 5 0.0  40 0.0   4 1.0   1 1
 2 0.0   5 1.0   3 1.0   1 1
12 0.0  30 0.0   1 1.0   1 1
 5 1.0  40 0.0   4 1.0   1 1
 3 1.0   4 1.0   3 1.0   1 1
 8 1.0   3 1.0   0 0.0   1 1
 3 0.0   2 1.0  40 0.0   1 1
 4 0.0   2 1.0   3 1.0   1 1
30 0.0   1 1.0   2 1.0   1 1
 1 1.0   1 1.0   1 1.0   0 0
 3 1.0   2 1.0  40 0.0   0 0
 5 0.8  40 0.0   2 1.0   0 0
 4 0.0   2 1.0   3 1.0   0 0
 6 0.0   3 1.0   5 0.9   0 0
25 0.9  20 0.9  15 0.9   0 0
30 0.7   5 1.0   4 1.0   0 0
 6 0.0   1 1.0  45 0.0   0 1
 3 0.0   1 1.0  36 0.0   0 1
 2 0.0   3 1.0  60 0.0   0 1
20 0.0   1 1.0   2 1.0   0 1
40 0.0   6 0.0  35 0.0   0 1
90 0.1   2 1.0  70 0.0   0 1
25 0.0  60 0.0  30 0.0   0 1
14 0.0  50 0.0  55 0.0   0 1
 5 0.0  45 0.0  50 0.0   0 1
70 0.0   3 1.0   2 1.0   0 1
30 0.1  25 0.0   3 1.0   0 1
20 0.0   0 0.0   0 0.0   0 1
"""


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """The features and labels of the built-in labelled blocks."""
    rows = np.array([line.split() for line in LABELLED.strip().splitlines()], dtype=np.float64)
    return rows[:, :-1], rows[:, -1].astype(int)


def fit_tree(features: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | float:
    """A binary decision tree by Gini impurity: (feature, threshold, below, above), or the share of label 1."""
    share = float(labels.mean())
    best = (len(labels) * share * (1 - share) - 1e-9, None, None)
    for feature in range(features.shape[1]) if depth and 0 < share < 1 else ():
        values = np.unique(features[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            below = features[:, feature] < threshold
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[below], labels[~below]))
            if impurity < best[0] - 1e-12:
                best = (impurity, feature, threshold)
    if best[1] is None:
        return share
    below = features[:, best[1]] < best[2]
    return best[1], best[2], fit_tree(features[below], labels[below], depth - 1), fit_tree(features[~below], labels[~below], depth - 1)


def is_main(tree: tuple | float, block: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, below, above = tree
        tree = below if block[feature] < threshold else above
    return tree >= 0.5


def text_blocks(page: str) -> list[tuple[str, int, float, int]]:
    """The page's blocks in order: text, words, share of words in links, and where the block lies.

    Unclosed, stray and cut-off tags are tolerated.  White space, also from
    character references, becomes one space.

    A class or id can mark a wrapper of the whole page as something beside the
    article, so a main element in it counts as such, and an article element too
    unless one, or a long unmarked paragraph, came before the wrapper: then it
    is a comment or a teaser.  The first article element counts whatever its class.
    """
    blocks, parts, links = [], [], 0
    opened: list[tuple[str, int, frozenset]] = []  # the last: elements that would start an article in there
    anchor, at, place, starters, seen = 0, 0, 0, frozenset(("article", "main")), False

    def add(text: str) -> None:
        nonlocal links
        if text:
            parts.append(text)
            links += len(html.unescape(text).split()) if anchor else 0

    def close() -> None:
        nonlocal links, seen
        words = html.unescape("".join(parts)).split()
        if words:
            blocks.append((" ".join(words), len(words), min(1.0, links / len(words)), place))
            seen |= place >= 0 and len(words) >= 25 and 2 * links < len(words)
        parts.clear()
        links = 0

    while match := MARKUP.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        slash, name, rest = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name in HIDDEN and not slash and not rest.endswith("/"):
            end = re.compile(rf"</{re.escape(name)}\s*>|(?=<body\b)" if name == "head" else rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        if name == "a":
            anchor = 0 if slash else 1
        if name == "br":
            parts.append(" ")
        if name in INLINE or name in HIDDEN:
            continue
        close()
        if slash:
            if any(tag == name for tag, *_ in opened):
                while opened.pop()[0] != name:
                    pass
        elif name not in VOID and name not in ("p", "li", "html", "body"):
            named = name != "main" and (name != "article" or seen) and any(BESIDE_WORDS.search(LAYOUT.sub("", a or b or c)) for a, b, c in NAMES.findall(rest)) if rest else False
            if name in BESIDE and not (name == "header" and place == 1):
                place, starters = -1, frozenset()
            elif named:
                place, starters = -1, starters - {"article"} if seen else starters
            elif name in starters:
                place, seen = 1, True
            opened.append((name, place, starters))
        place, starters = opened[-1][1:] if opened else (0, frozenset(("article", "main")))
    add(page[at:])
    close()
    return blocks


def main_text(page: str | None, tree: tuple | float) -> str:
    """The main blocks of a page, joined by line breaks; empty if there are none."""
    blocks = text_blocks(page or "")
    edge = ("", 0, 0.0, 0)
    around = zip(blocks, [edge, *blocks[:-1]], [*blocks[1:], edge])
    return "\n".join(b[0] for b, before, after in around if is_main(tree, (*b[1:3], *before[1:3], *after[1:3], b[3])))


def extract_text(pages: DataFrame, labelled: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text; other columns pass through.

    labelled: features and labels of blocks to learn the tree from, by default
    the built-in ones.  A null or empty page has an empty text.  Whole pages are
    read, one at a time, and no main block is shortened or left out.
    """
    tree = fit_tree(*(labelled or labelled_blocks()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [name for name in batch.schema.names if name != "html"]
            text = pa.array([main_text(page.as_py(), tree) for page in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(name) for name in kept] + [text], kept + ["text"])

    return pages.mapInArrow(run, pages.drop("html").schema.add("text", "string"))
