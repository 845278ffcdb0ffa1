"""Dense feature extraction for the toxicity model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringlake.llm.arrays import Words, sum_segments

FEATURES = (
    "log_words",
    "lexicon_weight",
    "lexicon_density",
    "strongest_word",
    "strong_words",
    "strong_density",
    "mild_words",
    "mild_density",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_weight",
)

_STRONG, _MILD = 0.3, 0.1
_STEM_LENGTHS = range(4, 8)
_STEM_MARKER = " …"
_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»‘’“”„…"
# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = (
    *("you", "your", "yours", "yourself", "you're", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tu", "toi", "ton", "vous", "votre"),
    *("tú", "usted", "eres", "vosotros"),
)
# Map leetspeak digits and symbols back to letters, and remove separators inserted within a word.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "*._-")
_OBFUSCATED_PATTERN = r"^\pL*([013457@$!*]{1,2}\pL+){1,3}[03@$]?$|^(\pL[*._-]){3,}\pL$"


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts. `codes` indexes the distinct spellings and their attributes."""

    codes: np.ndarray
    offsets: np.ndarray
    written: pa.Array
    plain: pa.Array
    is_punctuated: np.ndarray
    is_disguised: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Encode the words in `texts`. The `plain` form is trimmed of punctuation, lowercased and deobfuscated."""
        words = Words.of(texts)
        encoded = words.values.dictionary_encode()
        raw_words = encoded.dictionary.cast(pa.string())
        trimmed = pc.utf8_trim(raw_words, _PUNCTUATION)
        normalized = pc.utf8_lower(trimmed)
        is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATED_PATTERN)
        deobfuscated = [
            word.translate(_DEOBFUSCATION_TABLE)
            for word in normalized.filter(is_obfuscated).to_pylist()
        ]
        normalized = pc.replace_with_mask(
            normalized, is_obfuscated, pa.array(deobfuscated, pa.string())
        )
        flags = (
            pc.not_equal(raw_words, trimmed).to_numpy(False),
            is_obfuscated.to_numpy(False),
        )
        return cls(
            encoded.indices.to_numpy(), words.offsets, raw_words, normalized, *flags
        )

    def texts_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the words followed by one array of prefix stems per stem length, null where a word is too short."""
    lengths = pc.utf8_length(words)
    stems = (
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, n), _STEM_MARKER, ""
        )
        for n in _STEM_LENGTHS
    )
    return [
        words,
        *(
            pc.if_else(pc.greater_equal(lengths, n), stem, None)
            for n, stem in zip(_STEM_LENGTHS, stems)
        ),
    ]


def term_numbers(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the `vocabulary` indices of each word and its stems, with -1 for out-of-vocabulary terms."""
    indices = pc.index_in(pa.concat_arrays(extract_terms(words)), vocabulary).fill_null(
        -1
    )
    return indices.to_numpy().reshape(1 + len(_STEM_LENGTHS), len(words)).T


@dataclass(frozen=True)
class Lexicon:
    """Words and stems, each weighted by the probability that a single occurrence makes a text toxic."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, words: pa.Array) -> np.ndarray:
        return 1 - np.append(1 - self.weights, 1)[term_numbers(words, self.terms)].prod(
            axis=1
        )


def dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of `FEATURES` per text. All features are 0 for a text with no words."""
    words = EncodedWords.of(texts)
    n_words = np.diff(words.offsets)
    inv_n_words = 1 / np.maximum(n_words, 1)
    word_weights = lexicon.weigh(words.plain)
    hits = np.flatnonzero((word_weights > 0)[words.codes])
    text_indices = words.texts_of(hits)
    weights = word_weights[words.codes[hits]]

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts))

    def rate_by_text(mask: np.ndarray | pa.Array) -> np.ndarray:
        return sum_segments(np.asarray(mask)[words.codes], words.offsets) * inv_n_words

    max_weights = np.zeros(len(texts))
    np.maximum.at(max_weights, text_indices, weights)
    is_second_person = np.asarray(pc.is_in(words.plain, pa.array(_SECOND_PERSON)))
    pronoun_hits = np.flatnonzero(is_second_person[words.codes])
    features = {
        "log_words": np.log1p(n_words),
        "lexicon_weight": sum_by_text(weights),
        "lexicon_density": sum_by_text(weights) * inv_n_words,
        "strongest_word": max_weights,
        "strong_words": sum_by_text(weights >= _STRONG),
        "strong_density": sum_by_text(weights >= _STRONG) * inv_n_words,
        "mild_words": sum_by_text(weights >= _MILD),
        "mild_density": sum_by_text(weights >= _MILD) * inv_n_words,
        "second_person_rate": rate_by_text(is_second_person),
        "second_person_proximity": sum_by_text(
            weights
            / _nearest_distances(hits, pronoun_hits, words.offsets, text_indices)
        ),
        "capitals_rate": rate_by_text(
            pc.and_(
                pc.utf8_is_upper(words.written),
                pc.greater(pc.utf8_length(words.plain), 2),
            )
        ),
        "exclamation_rate": rate_by_text(
            pc.or_(pc.ends_with(words.written, "!"), pc.ends_with(words.written, "??"))
        ),
        "punctuation_rate": rate_by_text(words.is_punctuated),
        "obfuscation_rate": rate_by_text(words.is_disguised),
        "obfuscated_weight": sum_by_text(
            weights * words.is_disguised[words.codes[hits]]
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _nearest_distances(
    positions: np.ndarray,
    targets: np.ndarray,
    offsets: np.ndarray,
    text_indices: np.ndarray,
) -> np.ndarray:
    """Return each position's distance in words to the nearest target in its text (at least 1, infinite if none)."""
    targets = np.concatenate([[-1], targets, offsets[-1:]])
    next_indices = np.searchsorted(targets, positions)
    left = targets[next_indices - 1]
    right = targets[next_indices]
    left_dist = np.where(left >= offsets[text_indices], positions - left, np.inf)
    return np.maximum(
        1,
        np.minimum(
            left_dist,
            np.where(right < offsets[text_indices + 1], right - positions, np.inf),
        ),
    )
