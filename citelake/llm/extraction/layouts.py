"""Generate labeled synthetic training pages by filling common site layouts with random text.

Some pages use semantic HTML, some use descriptive class names, and some use neither, so the model has to learn
density and position features as well as names.
"""

from __future__ import annotations

import string
from random import Random

# Labels an element as main text or boilerplate. Descendants inherit the label unless they override it.
LABEL_ATTRIBUTE = "data-main"

# Maps each page component to its semantic tags and common class names.
_PAGE_COMPONENTS = {
    "article": (
        "article main",
        "article post entry-content story post-body content main-content articleBody",
    ),
    "menu": ("nav", "nav menu navbar main-menu breadcrumbs site-nav pagination"),
    "header": ("header", "header masthead site-header topbar page-header"),
    "footer": ("footer", "footer site-footer copyright page-footer post-footer"),
    "side": ("aside", "sidebar widget related related-posts popular side-column"),
    "advert": ("", "ad ads advert ad-slot sponsored promo banner"),
    "notice": ("", "cookie-notice consent alert popup notice share-buttons social"),
    "form": ("form", "newsletter subscribe search login"),
    "comments": ("", "comments comment-list discussion responses post-comments"),
}
_NEUTRAL_CLASSES = (
    "",
    "",
    "row",
    "col-8",
    "wrapper",
    "container",
    "inner",
    "box",
    "c7",
    "block",
)


class _PageGenerator:
    def __init__(self, rng: Random, vocabulary: list[str]) -> None:
        self.rng, self.words = rng, vocabulary
        self.semantic, self.named = rng.choice(
            ((0.95, 1), (0.95, 1), (0.5, 0.9), (0, 1), (0, 0.7), (0, 0))
        )
        self.verbosity = rng.choice((3, 12, 40, 40, 80))

    def phrase(self, max_words: int) -> str:
        return " ".join(
            self.rng.choices(self.words, k=self.rng.randint(1, max_words))
        ).capitalize()

    def prose(self, n_words: int) -> str:
        punct = self.rng.choice((".", ".", ".", ".", "", "!"))
        return " ".join(
            self.phrase(min(n_words, 18)) + punct
            for _ in range(1 + int(self.rng.expovariate(9 / n_words)))
        )

    def links(self, max_words: int) -> str:
        items = [
            f'<a href="/">{self.phrase(max_words)}</a>'
            for _ in range(self.rng.randint(1, 7))
        ]
        return (
            "<ul><li>" + "<li>".join(items) + "</ul>"
            if self.rng.random() < 0.7
            else " | ".join(items)
        )

    def box(self, content: str, classes: tuple[str, ...] = _NEUTRAL_CLASSES) -> str:
        return f'<div class="{self.rng.choice(classes)}">{content}</div>'

    def part(self, kind: str, content: str, hinted: bool = False) -> str:
        tags, classes = map(str.split, _PAGE_COMPONENTS[kind])
        if tags and self.rng.random() < self.semantic:
            tag, class_name = self.rng.choice(tags), ""
        else:
            class_choices = (
                classes
                if hinted or self.rng.random() < self.named
                else _NEUTRAL_CLASSES
            )
            tag = self.rng.choice(("div", "div", "section"))
            class_name = self.rng.choice(class_choices)
        return f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="{int(kind == "article")}">{content}</{tag}>'

    def clutter(self, kind: str, hinted: bool = False) -> str:
        rng = self.rng
        if kind == "comments":
            tag = rng.choice(("div", "li", "article"))
            posts = (
                f"<{tag}><b>{self.phrase(2)}</b><p>{self.prose(30)}</{tag}>"
                for _ in range(rng.randint(1, 6))
            )
            content = f"<h3>{self.phrase(2)}</h3>" * rng.randint(0, 1) + "".join(posts)
        elif kind == "menu":
            content = self.links(2)
        else:
            text = self.prose(
                rng.choice((6, 14, 60 if hinted or self.named == 1 else 14))
            )
            heading = (
                f"<h1>{self.phrase(3)}</h1>"
                if kind == "header"
                else f"<h3>{self.phrase(3)}</h3>"
            )
            variants = (
                text,
                text,
                f"<p>{text}</p>",
                f'{text} <a href="/">{self.phrase(2)}</a>',
                heading + self.links(6),
            )
            content = rng.choice(
                (*variants, f"{heading}<p>{text}</p>", f"<p>{text}</p>{self.links(3)}")
            )
        return self.part(kind, content, hinted)

    def block(self) -> str:
        rng, text = self.rng, self.prose(self.verbosity)
        if rng.random() < 0.75:
            return (
                f"<p>{text}"
                + f' <a href="/">{self.phrase(3)}</a> {self.prose(9)}'
                * (rng.random() < 0.15)
                + "</p>"
            )
        return rng.choice(
            (
                f"<h2>{self.phrase(6)}</h2>",
                f"<section><h2>{self.phrase(6)}</h2><p>{text}</p></section>",
                "<ul>"
                + "".join(f"<li>{self.phrase(12)}" for _ in range(rng.randint(2, 4)))
                + "</ul>",
                f"<blockquote><p>{text}</p></blockquote>",
                f"<pre>{text}</pre>",
                f"<table><tr><td>{self.phrase(3)}<td>{self.phrase(9)}<tr><td>{self.phrase(3)}<td>{text}</table>",
                f"<figure><figcaption>{self.phrase(9)}</figcaption></figure>",
                self.box(text),
                f'<div style="display:none" {LABEL_ATTRIBUTE}="0">{text}</div>',
            )
        )

    def article(self) -> str:
        rng = self.rng
        blocks = [f"<p>{self.prose(self.verbosity)}</p>"]
        blocks += [self.block() for _ in range(rng.choice((0, 1, 2, 4, 7, 12)))]
        if rng.random() < 0.12:
            paragraphs = [self.prose(60) for _ in blocks]
            blocks = rng.choice(
                (["<br><br>".join(paragraphs)], list(map(self.box, paragraphs)))
            )
        for kind in ("advert", "notice", "side", "form"):
            if rng.random() < 0.12:
                blocks.insert(
                    rng.randint(1, len(blocks)), self.clutter(kind, hinted=True)
                )
        body = "".join(blocks)
        body = (
            self.box(body, ("", "body", "text", "entry-content"))
            if rng.random() < 0.25
            else body
        )
        headline = f"<h1>{self.prose(9)}</h1>" * (rng.random() < 0.8)
        boilerplate = (
            self.clutter(kind, hinted=True)
            for kind in ("footer", "comments")
            if rng.random() < 0.12
        )
        return self.part("article", headline + body + "".join(boilerplate))

    def page(self) -> str:
        rng = self.rng
        if rng.random() < 0.04:
            return rng.choice(
                (self.prose(30), self.block() + self.block(), self.block())
            )
        boilerplate_prob = rng.choice((0.15, 0.5, 0.5, 0.8))

        def sample_boilerplate(*kinds: str) -> str:
            return "".join(
                self.clutter(kind) for kind in kinds if rng.random() < boilerplate_prob
            )

        body = (
            self.article() if rng.random() < 0.95 or self.named < 1 else ""
        ) + sample_boilerplate("comments")
        for classes in (
            ("", "main", "content"),
            (*_NEUTRAL_CLASSES, "page", "has-sidebar"),
        ):
            body = self.box(body, classes) if rng.random() < 0.3 else body
            body = (
                sample_boilerplate("side") + body
                if rng.random() < 0.3
                else body + sample_boilerplate("side") * (rng.random() < 0.4)
            )
        return (
            sample_boilerplate("notice", "header", "menu", "advert")
            + body
            + sample_boilerplate("form", "footer")
        )


def generate_synthetic_pages(count: int = 1000, seed: int = 0) -> list[str]:
    """Generate ``count`` HTML pages of random words, with elements labeled by :data:`LABEL_ATTRIBUTE`."""
    rng = Random(seed)
    vocabulary = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(500)
    ]
    return [_PageGenerator(rng, vocabulary).page() for _ in range(count)]
