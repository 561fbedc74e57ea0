"""Train a DOM node classifier and use it to extract the main text of web pages. No shuffle is required."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from citelake.llm.batches import make_text_udf
from citelake.llm.extraction.boosting import BoostedTrees, fit_trees
from citelake.llm.extraction.dom import parse
from citelake.llm.extraction.features import Forest
from citelake.llm.extraction.layouts import LABEL_ATTRIBUTE, generate_synthetic_pages
from citelake.llm.training import bounded_sample


def main_text_mask(forest: Forest) -> np.ndarray:
    """Return a mask of nodes containing main text. Text inherits its nearest label and defaults to main text."""
    labels = np.ones(len(forest.parents), np.int64)
    for offset, page in zip(forest.roots, forest.pages):
        for node, attributes in page.attributes.items():
            if LABEL_ATTRIBUTE in attributes:
                labels[offset + node] = 2 * page.depths[node] + (
                    attributes[LABEL_ATTRIBUTE] == "1"
                )
    return forest.over_subtree(forest.is_text & (forest.over_path(labels) % 2 == 1)) > 0


def fit_extractor(
    annotated: DataFrame | None = None, sample_rows: int = 1000
) -> BoostedTrees:
    """Train on the built-in synthetic pages plus up to ``sample_rows`` pages from ``annotated``.

    In its ``html`` column, ``data-main="0"`` labels an element as boilerplate and ``data-main="1"`` as main text.
    """
    pages = generate_synthetic_pages()
    if annotated is not None:
        with bounded_sample(
            annotated.select("html").dropna(), sample_rows, "html"
        ) as sample:
            pages += sorted(row.html for row in sample.rows.collect())
    forest = Forest(list(map(parse, pages)))
    has_text = forest.over_subtree(forest.is_text) > 0
    return fit_trees(forest.features()[:, has_text], main_text_mask(forest)[has_text])


def join_selected_blocks(forest: Forest, selected: np.ndarray) -> list[str]:
    """Concatenate each page's selected text blocks in document order, separated by single spaces."""
    pages = zip(forest.roots.tolist(), forest.pages)
    return [
        " ".join(text for node, text in page.texts.items() if selected[offset + node])
        for offset, page in pages
    ]


def extract(model: BoostedTrees, pages: Sequence[str]) -> list[str]:
    """Extract the main text of each page."""
    forest = Forest(list(map(parse, pages)))
    return join_selected_blocks(forest, forest.decode(model.logits(forest.features())))


def _extract_column(model: BoostedTrees, pages: pa.Array) -> pa.Array:
    return pa.array(extract(model, pages.to_pylist()), pa.string())


def main_text(html: Column | str, model: BoostedTrees) -> Column:
    """Extract a full page's article text, dropping menus, headers, footers, sidebars, notices, ads, forms and comments.

    Character references are decoded and whitespace is collapsed to single spaces. Null pages and pages without an
    article return an empty string. Malformed HTML is parsed on a best-effort basis.
    """
    return make_text_udf(lambda: partial(_extract_column, model), "string")(html)
