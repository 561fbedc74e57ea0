"""Synthetic training data: fake PII inserted into corpus excerpts, so no manual annotation is needed.

All values are randomly generated, not taken from real people. Similar-looking non-PII values are inserted without
a label as hard negatives.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from citelake.llm.pii.patterns import PATTERN_KINDS
from citelake.llm.pii.tagger import TRAINING_WINDOW, Example

PII_KINDS = (*PATTERN_KINDS, "ssn", "secret")

# In a template, # is a digit, ~ a word, ^ a top-level domain and ¬ a number up to 255. A letter and a count in braces
# give that many random characters: h for hexadecimal, u for uppercase alphanumeric, m for mixed-case alphanumeric.
_PII_TEMPLATES = {
    "email": (
        "~@~.^",
        "~.~@~.^",
        "~.##@~#.~.^",
        "~_~#@~-~.^",
        "~+~@~.~.^",
        "~ at ~ dot ^",
        "~.~ at ~ dot ^",
        "~ dot ~ at ~ dot ^",
        "~ [at] ~ [dot] ^",
        "~[at]~[dot]^",
        "~(at)~.^",
        "~.~ (at) ~ (dot) ^",
        "~ @ ~.^",
        "~## AT ~ DOT ^",
    ),
    "ip": (
        "¬.¬.¬.¬",
        "¬.¬.¬.¬",
        "¬[.]¬[.]¬[.]¬",
        ":".join(["{h4}"] * 8),
        "{h4}:{h3}::{h4}:{h3}",
    ),
    "card": (
        "################",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+#-###-###-####",
        "+## # ## ## ## ##",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
    ),
    "ssn": ("###-##-####",),
    "secret": ("{h40}", "{h32}", "AKIA{u16}", "sk-{m32}", "ghp_{m36}", "{m28}"),
}
_NON_PII_TEMPLATES = (
    "#",
    "##",
    "###",
    "19##",
    "20##",
    "#####",
    "######",
    "#.#",
    "#.#.",
    "v#.##.#",
    "#.##",
    "##%",
    "$##.##",
    "#,###",
    "##,###,###",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#.0#.20##",
    "1#:##",
    "0#:##:##",
    "19##-20##",
    "pp. ###-###",
    "(20##)",
    "[##]",
    "##th",
    "#x#",
    "###px",
    "version #.#",
    "~.^",
    "www.~.^",
    "https://~.^/~/##",
    "~.py",
    "~_~",
    "@~",
    "at ~",
    "~ at ~ ~",
    "~ dot",
    "~-~",
    "~'s",
    "+#",
    "-##",
    "# + # = ##",
    "# ## #",
    "(~)",
    '"~"',
    "~ = ~(#);",
    "<~>",
    "~#",
    "~_~_##.~",
    "~ at ~",
    "~ ~ at ~ ~.",
    "at at at at",
    "~~~",
    "~~~~~",
    "~!! ~!!",
    "~*** ~%%%",
    "~$$$ ~&&&",
    "----------",
    "...",
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "info", "gov")
_SPAN_DELIMITERS = (
    *[(" ", " ")] * 10,
    (" ", ". "),
    (" ", ", "),
    (" ", ".\n"),
    ("\n", " "),
    (" ", "\n"),
    ("\n", "\n"),
    (": ", " "),
    (" (", ") "),
    (" <", "> "),
    (' = "', '" '),
    ("='", "'"),
    ("=", " "),
    (" ", "!! "),
    (" ", "### "),
    (" ", "%%% "),
)
_ALPHABETS = {
    "h": "0123456789abcdef",
    "u": string.ascii_uppercase + string.digits,
    "m": string.ascii_letters + string.digits,
}
_PLACEHOLDER = re.compile(r"[#~^¬]|\{([hum])([0-9]+)\}")

# Text with these characters may contain real PII, which would be mislabelled as non-PII in the training data.
_UNSAFE_PROSE = re.compile(r"[0-9@]")


class _ExampleGenerator:
    def __init__(self, prose: Sequence[str]) -> None:
        self.rng = Random(0)
        self.prose = [
            text for text in prose if text.strip() and not _UNSAFE_PROSE.search(text)
        ]
        self.words = re.findall(r"\b[a-z]{2,9}\b", " ".join(self.prose))

    def word(self) -> str:
        if self.words and self.rng.random() < 0.4:
            return self.rng.choice(self.words)
        return "".join(
            self.rng.choices(
                string.ascii_lowercase + "aeiou" * 2, k=self.rng.randint(2, 8)
            )
        )

    def fill(self, template: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            if match[1]:
                return "".join(self.rng.choices(_ALPHABETS[match[1]], k=int(match[2])))
            if match[0] in "#¬":
                return str(self.rng.randrange(10 if match[0] == "#" else 256))
            return (
                self.word() if match[0] == "~" else self.rng.choice(_TOP_LEVEL_DOMAINS)
            )

        value = _PLACEHOLDER.sub(expand_placeholder, template)
        return self.rng.choices((value, value.upper(), value.capitalize()), (12, 1, 1))[
            0
        ]

    def background(self, length: int) -> str:
        text = ""
        while len(text) < length:
            if self.prose and self.rng.random() < 0.6:
                text += self.rng.choice(self.prose) + " "
            else:
                text += "".join(
                    self.fill("~") + self.rng.choices((" ", ", ", ". "), (12, 1, 1))[0]
                    for _ in range(9)
                )
        return text[:length]

    def example(self) -> Example:
        rng = self.rng
        text = self.background(rng.randrange(36))
        spans = []
        while rng.random() < (0.55 if spans else 0.92):
            kind = rng.choices((*PII_KINDS, None), (7, 3, 3, 5, 1.5, 2.5, 14))[0]
            value, (before, after) = self.fill(
                rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES))
            ), rng.choice(_SPAN_DELIMITERS)
            prefix = text.rstrip(" ") + before
            if len(prefix + value + after) > TRAINING_WINDOW:
                break
            spans += [(kind, len(prefix), len(prefix + value))] if kind else []
            text = prefix + value + after + self.background(rng.choice((0, 4, 9, 14)))
        return (
            text + self.background(TRAINING_WINDOW - len(text)) * (rng.random() < 0.9)
        )[:TRAINING_WINDOW], spans


def generate_synthetic_examples(
    prose: Sequence[str], count: int = 12_000
) -> Iterator[Example]:
    """Generate ``count`` short texts with labelled spans. ``prose`` holds short background excerpts and may be empty."""
    generator = _ExampleGenerator(prose)
    return (generator.example() for _ in range(count))
