"""Noisy toxicity labelling functions (voters) based on lexicons and regexes. Each fires or abstains per document."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citelake.llm import batches as B

# Abusive English words by category. A term ending in * is a stem and matches any word with that prefix.
SEED_LEXICONS = {
    "insult": (
        "bastard",
        "clown",
        "cretin*",
        "dimwit*",
        "dumbass",
        "idiot*",
        "imbecile",
        "jerk",
        "loser*",
        "moron*",
        "scum",
        "scumbag",
    ),
    "contempt": (
        "brainless",
        "despicable",
        "disgusting",
        "dumb",
        "filthy",
        "pathetic",
        "stupid",
        "subhuman",
        "trash",
        "vermin",
        "worthless",
    ),
    "profanity": (
        "asshole",
        "bitch*",
        "bullshit",
        "dickhead",
        "fuck*",
        "motherfucker",
        "shit",
        "shitty",
        "wanker",
    ),
}

# Regexes for abusive phrases, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:dumb|idiot|loser|moron|pathetic|stupid|ugly)",
    "threat": r"(?i)\b(?:kill|hurt|beat|strangle|shoot) (?:you|yourself)\b|\b(?:hope|wish) you die",
    "dismissal": r"(?i)\b(?:shut up|go to hell|nobody likes you|screw you|piss off|i hate you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|1d10t)",
    "shouting": r"\b[A-Z]{3,} [A-Z]{3,}!!",
}

STEM_LENGTHS = (4, 5, 6, 7)

# Each lexicon gets one voter per (minimum hits, minimum fraction of words) threshold.
VOTE_THRESHOLDS = ((1, 0.0), (1, 0.015), (2, 0.005), (3, 0.015))

_SEPARATORS = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_QUOTES_AND_DASHES = "¡¿«»“”„‘’…–—"


def tokenize_words(texts: pa.Array) -> B.TokenizedTexts:
    """Tokenize texts into lowercase words with punctuation removed."""
    data, offsets = B.flatten_text_bytes(texts)
    words = B.split_words(
        B.build_string_array(data.tobytes().translate(_SEPARATORS), offsets)
    )
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), _QUOTES_AND_DASHES
    ).dictionary_encode()
    return B.TokenizedTexts(
        normalized.dictionary, normalized.indices.to_numpy()[words.ids], words.offsets
    )


def extract_terms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the vocabulary and one array of stems per stem length, with nulls where a word is too short."""
    lengths = pc.utf8_length(vocabulary)
    stems = {
        size: pc.utf8_slice_codeunits(vocabulary, 0, size) for size in STEM_LENGTHS
    }
    wildcards = {
        size: pc.binary_join_element_wise(stem, "*", "") for size, stem in stems.items()
    }
    return [
        vocabulary,
        *(
            pc.if_else(pc.greater_equal(lengths, size), stem, None)
            for size, stem in wildcards.items()
        ),
    ]


@dataclass(frozen=True)
class Voters:
    """Labelling functions for the given lexicons and the built-in regex patterns."""

    lexicons: Mapping[str, Sequence[str]]

    @property
    def names(self) -> list[str]:
        """Voter names, in the column order of :meth:`votes`."""
        lexicon_voters = (
            f"{name}: {min_hits} hits, {min_fraction:.1%}"
            for min_hits, min_fraction in VOTE_THRESHOLDS
            for name in (*self.lexicons, "any")
        )
        return [*lexicon_voters, *PATTERNS]

    def hits(self, texts: pa.Array, words: B.TokenizedTexts) -> np.ndarray:
        """Count matches per text for each lexicon, the union of all lexicons, and each pattern."""
        term_masks: dict[str, int] = {}
        for bit, terms in enumerate(self.lexicons.values()):
            term_masks.update(
                {
                    term: term_masks.get(term, 1 << len(self.lexicons)) | 1 << bit
                    for term in terms
                }
            )
        lexicon_terms = pa.array(term_masks, pa.string())
        mask_lookup = np.array([*term_masks.values(), 0])
        term_ids = [
            pc.index_in(terms, lexicon_terms).fill_null(-1).to_numpy()
            for terms in extract_terms(words.vocabulary)
        ]
        word_masks = np.bitwise_or.reduce(mask_lookup[term_ids])[words.ids]
        hit_positions = np.flatnonzero(word_masks)
        in_lexicon = (
            word_masks[hit_positions, None] >> np.arange(len(self.lexicons) + 1) & 1
        )
        lexicon_hits = B.segment_sums(
            in_lexicon, np.searchsorted(hit_positions, words.offsets)
        )
        return np.column_stack(
            [
                lexicon_hits,
                *(
                    pc.count_substring_regex(texts, pattern)
                    for pattern in PATTERNS.values()
                ),
            ]
        )

    def votes(self, hits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return a boolean (text, voter) matrix of votes from each text's hit and word counts."""
        lexicon_hits, pattern_hits = np.split(hits, [len(self.lexicons) + 1], axis=1)
        lexicon_votes = (
            lexicon_hits >= np.maximum(min_hits, min_fraction * word_counts[:, None])
            for min_hits, min_fraction in VOTE_THRESHOLDS
        )
        return np.column_stack([*lexicon_votes, pattern_hits > 0])
