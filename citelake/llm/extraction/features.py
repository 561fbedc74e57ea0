"""Vectorized feature extraction and constrained node selection over a batch of DOM trees."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np

from citelake.llm import batches as B
from citelake.llm.extraction.dom import TEXT, Page

# Tag names and class, id and role tokens, grouped by the page component they indicate.
HINTS = {
    "article": "article main entry post story prose articlebody",
    "content": "content body text page blog",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc tags skip",
    "frame": "header footer masthead contentinfo topbar copyright colophon legal hdr ftr foot",
    "side": "aside sidebar side complementary widget related recommended popular trending rail teaser",
    "advert": "ad ads adv advert adverts advertisement adsbygoogle sponsor sponsored promo banner",
    "notice": "cookie cookies consent gdpr notice alert dialog modal popup paywall disclaimer share sharing social",
    "form": "form fieldset search login signup subscribe newsletter",
    "comment": "comment comments reply replies respond responses discussion disqus feedback",
    "hidden": "hidden",
}

# Groups of tags with the same structural role.
TAG_GROUPS = (
    TEXT,
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl",
    "li dt dd",
    "table tbody tr td th",
    "blockquote pre",
    "div section",
)

_HINT_BITS = {
    word: 1 << bit for bit, words in enumerate(HINTS.values()) for word in words.split()
}
_TAG_GROUP = {
    tag: group for group, tags in enumerate(TAG_GROUPS) for tag in tags.split()
}
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def _hint_bitmask(attributes: dict[str, str | None]) -> int:
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in attributes or _INVISIBLE.search(
        attributes.get("style") or ""
    )
    return sum(
        {
            _HINT_BITS.get(token.lower(), 0)
            for token in _TOKEN.findall(names + " hidden" * bool(is_hidden))
        }
    )


class Forest:
    """DOM trees of multiple pages concatenated into flat arrays. Traversals use one array operation per level."""

    def __init__(self, pages: Sequence[Page]) -> None:
        self.pages = pages
        self.roots = B.lengths_to_offsets([len(page.tags) for page in pages])
        self.page_of = np.repeat(np.arange(len(pages)), np.diff(self.roots))
        self.parents = self._joined("parents") + self.roots[self.page_of]
        self.depths = self._joined("depths")
        self.groups = np.array(
            [_TAG_GROUP.get(tag, -1) for page in pages for tag in page.tags]
        )
        self.is_text = self.groups == _TAG_GROUP[TEXT]
        self._levels = np.split(
            np.argsort(self.depths, kind="stable"), np.cumsum(np.bincount(self.depths))
        )[1:-1]

    def _joined(self, field_name: str) -> np.ndarray:
        return np.fromiter(
            chain.from_iterable(getattr(page, field_name) for page in self.pages),
            np.int64,
        )

    def over_subtree(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(np.float32)
        for level in reversed(self._levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def over_path(
        self, values: np.ndarray, combine: np.ufunc = np.maximum
    ) -> np.ndarray:
        """Aggregate ``values`` over each node and its ancestors using ``combine``."""
        combined = values.copy()
        for level in self._levels:
            combined[level] = combine(combined[level], combined[self.parents[level]])
        return combined

    def _over_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parents, values * (self.depths > 0), len(values))

    def _page_best(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self.roots[:-1])[self.page_of]

    def features(self) -> np.ndarray:
        """Build the feature matrix, with shape (n_features, n_nodes)."""
        texts = [text for page in self.pages for text in page.texts.values()]
        stats = np.zeros((3, len(self.parents)))
        stats[:, self.is_text] = (
            list(map(len, texts)),
            self._joined("linked"),
            [text.count(".") for text in texts],
        )
        node_chars, node_link_chars, _ = stats
        is_headline = self.groups == _TAG_GROUP["h1"]
        chars, link_chars, periods = map(self.over_subtree, stats)
        nodes, blocks, headlines = map(
            self.over_subtree, (self.depths >= 0, self.is_text, is_headline)
        )
        root = self.roots[self.page_of]
        parent = self.parents

        in_boilerplate, name_features = self._name_features(
            headlines > 0, chars - link_chars > 0.7 * chars[root]
        )
        # Credit each paragraph's text to its parent element. The highest-scoring element is likely the article body.
        content_chars = (node_chars - node_link_chars) * ~in_boilerplate
        score = self._over_children(self._over_children(content_chars))
        clean_chars = self.over_subtree(content_chars)
        relative_score = score / (self._page_best(score) + 1)
        link_density = link_chars / (chars + 1)
        densities = [
            chars,
            blocks,
            headlines,
            relative_score,
            link_density,
            chars / nodes,
            periods / (blocks + 0.1),
            chars / (chars[root] + 1),
            clean_chars / (clean_chars[root] + 1),
        ]
        non_root = self.depths > 0
        context = [
            *(
                values[ancestor]
                for ancestor in (parent, parent[parent])
                for values in densities
            ),
            self.over_path(relative_score * non_root),
            self.over_subtree(relative_score > 0.9),
            self.over_path(link_density * (blocks > 1) * (headlines == 0) * non_root),
        ]
        chars_before = np.cumsum(node_chars) - node_chars
        headlines_before = np.cumsum(is_headline)
        position = [
            self.depths,
            (chars_before - chars_before[root]) / (chars[root] + 1),
            headlines_before - headlines_before[root],
            headlines[root],
        ]
        return np.array(
            [
                *name_features,
                *densities,
                *context,
                *position,
                *self._sibling_features(chars),
            ],
            np.float32,
        )

    def _name_features(
        self, has_headline: np.ndarray, has_most_text: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the boilerplate mask and the features derived from tag names and attribute tokens."""
        bits = np.array(
            [_HINT_BITS.get(tag, 0) for page in self.pages for tag in page.tags]
        ) * (self.depths > 0)
        for offset, page in zip(self.roots.tolist(), self.pages):
            for node, attributes in page.attributes.items():
                bits[offset + node] |= _hint_bitmask(attributes)
        hints = {name: bits >> bit & 1 == 1 for bit, name in enumerate(HINTS)}
        negative_hint = np.any(
            [
                mask
                for name, mask in hints.items()
                if name not in ("article", "content")
            ],
            axis=0,
        )
        # A wrapper such as <div class="has-sidebar"> is not boilerplate: it contains the headline and article body.
        is_wrapper = has_headline & (
            has_most_text | (self.over_subtree(hints["article"] & ~negative_hint) > 0)
        )
        in_boilerplate = self.over_path(negative_hint & (hints["frame"] | ~is_wrapper))
        is_article = hints["article"] & ~in_boilerplate
        in_article = self.over_path(is_article)
        has_article = self._page_best(in_article)
        return in_boilerplate, [
            *(self.groups == group for group in range(len(TAG_GROUPS))),
            self.groups[self.parents],
            *hints.values(),
            *map(self.over_path, hints.values()),
            *(negative_hint, in_boilerplate, in_article, has_article),
            in_article | (self.over_subtree(is_article) > 0) | ~has_article,
        ]

    def _sibling_features(self, chars: np.ndarray) -> list[np.ndarray]:
        n_siblings = self._over_children(chars > 0)[self.parents]
        n_paragraphs = self._over_children(self.groups == _TAG_GROUP["p"])[self.parents]
        char_fraction = chars / (chars[self.parents] + 1)
        return [
            n_siblings,
            char_fraction,
            char_fraction * n_siblings,
            n_paragraphs / (n_siblings + 0.1),
        ]

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Return the node mask that maximizes the sum of ``scores``, subject to two constraints.

        A selected node must have a selected parent, and a selected element must have at least one selected child.
        This excludes paragraphs inside a rejected sidebar and ensures that a selected article is never empty.
        """
        totals = scores.astype(float)
        child_sum = np.zeros(len(totals))
        child_max = np.where(self.is_text, 0.0, -np.inf)
        for level in (*reversed(self._levels), self.roots[:-1]):
            totals[level] += child_sum[level] + np.minimum(child_max[level], 0)
            children = level[self.depths[level] > 0]
            np.add.at(
                child_sum, self.parents[children], np.maximum(totals[children], 0)
            )
            np.maximum.at(child_max, self.parents[children], totals[children])
        return self.over_path(
            (totals > 0) | ((totals == child_max[self.parents]) & (self.depths > 0)),
            np.minimum,
        )
