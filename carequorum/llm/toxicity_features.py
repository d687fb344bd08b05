"""Dense document-level features for the toxicity classifier."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carequorum.llm.batches import Words, utf8_buffers

# Common insults and profanity. The lexicon learned from labels adds corpus-specific terms.
INSULTS = (
    "arschloch",
    "asshole",
    "bastard",
    "bitch",
    "connard",
    "cretin",
    "crétin",
    "dickhead",
    "dumb",
    "dumbass",
    "estúpido",
    "fuck",
    "fucker",
    "fucking",
    "gilipollas",
    "idiot",
    "idiota",
    "idiots",
    "imbecile",
    "imbécil",
    "jerk",
    "loser",
    "merde",
    "mierda",
    "moron",
    "morons",
    "salaud",
    "scheiße",
    "scum",
    "scumbag",
    "shit",
    "stupid",
    "trottel",
    "wanker",
)
# Second-person forms in English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "you're",
    "your",
    "yours",
    "yourself",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "eres",
)
# Map leetspeak digits and symbols to letters, and remove punctuation inserted between letters.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "._-*")
_OBFUSCATED_PATTERN = "|".join(
    [
        r"\pL[013457@$!*]+\pL",
        r"^[013457@$]\pL\pL",
        r"^\pL+[013457@$]{1,2}$",
        r"^(\pL[._*-]){2}",
    ]
    + [letter * 3 for letter in string.ascii_lowercase]
)
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")
_SEPARATORS = string.whitespace + ',;:?"()[]{}<>/|'
_IS_SEPARATOR = np.array([chr(byte) in _SEPARATORS for byte in range(256)])
_IS_PUNCTUATION = np.array([chr(byte) in string.punctuation for byte in range(256)])
_STEM_LENGTHS = (4, 5, 7)
_STEM_MARKER = "…"
_STRONG_EVIDENCE = 0.6
_PASSAGE_WORDS = 200
_MAX_OCCURRENCES = 3
# Multiples of a power of two sum exactly in any order, which keeps training deterministic.
_WEIGHT_STEP = 2**-10


@dataclass(frozen=True)
class Lexicon:
    """Words and stems with toxicity evidence scores in [0, 1], one column per training split."""

    terms: pa.Array
    evidence: np.ndarray


class TokenizedBatch:
    """A batch of tokenized texts, dictionary-encoded so each distinct word is processed once."""

    def __init__(self, texts: pa.Array):
        self.words = Words.cut(texts, _find_separator_boundaries)
        self.owners = self.words.owners()
        encoded = self.words.values.dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.written = encoded.dictionary
        trimmed = pc.utf8_trim(
            pc.utf8_lower(self.written), _SEPARATORS + ".!'*_-#%&~“”‘’«»¿¡…"
        )
        self.is_disguised = pc.match_substring_regex(trimmed, _OBFUSCATED_PATTERN)
        deobfuscated = [
            _deobfuscate_word(word)
            for word in trimmed.filter(self.is_disguised).to_pylist()
        ]
        self.plain = pc.replace_with_mask(
            pc.utf8_trim(trimmed, string.punctuation),
            self.is_disguised,
            pa.array(deobfuscated, trimmed.type),
        )

    def terms(self) -> list[pa.Array]:
        """Return the distinct words' normalized forms, followed by one array per stem length."""
        stems = (
            pc.utf8_replace_slice(self.plain, n, 1 << 31, _STEM_MARKER)
            for n in _STEM_LENGTHS
        )
        return [self.plain, *stems]

    def each_word(self, values_by_code: pa.Array) -> np.ndarray:
        return values_by_code.to_numpy(zero_copy_only=False)[self.codes]


def weighted_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct words and stems of each text as ``(term, weight)`` structs.

    The weight is the term frequency per passage, capped at 3. A text's label therefore contributes
    strongly to its frequent terms and only weakly to incidental terms in a long text.
    """
    batch = TokenizedBatch(texts)
    term_arrays = batch.terms()
    encoded = pa.concat_arrays(term_arrays).dictionary_encode()
    term_ids = encoded.indices.to_numpy().reshape(len(term_arrays), len(batch.plain))
    # The stems of a short word are identical, so count them only once.
    is_distinct = np.diff(term_ids, axis=0, prepend=-1) != 0
    keys = (batch.owners << 32) | term_ids[:, batch.codes]
    keys, term_counts = np.unique(keys[is_distinct[:, batch.codes]], return_counts=True)

    passage_counts = np.maximum(np.diff(batch.words.bounds) / _PASSAGE_WORDS, 1)
    weights = np.minimum(term_counts / passage_counts[keys >> 32], _MAX_OCCURRENCES)
    weights = np.ceil(weights / _WEIGHT_STEP) * _WEIGHT_STEP
    terms = encoded.dictionary.take(keys & 0xFFFFFFFF).cast(pa.string())
    entries = pa.StructArray.from_arrays([terms, weights], ["term", "weight"])
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, entries)


def dense_features(
    texts: pa.Array, lexicon: Lexicon, folds: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the features of each text. ``folds`` selects each text's lexicon evidence column."""
    batch = TokenizedBatch(texts)
    text_ids = batch.owners
    sum_by_text = batch.words.totals
    lengths = np.maximum(np.diff(batch.words.bounds), 1)

    # Pad the evidence table with a final row of zeros for out-of-vocabulary terms.
    table = np.pad(lexicon.evidence, ((0, 1), (0, 0)))
    word_folds = folds[text_ids]
    term_ids = (
        pc.index_in(pa.concat_arrays(batch.terms()), lexicon.terms)
        .fill_null(-1)
        .to_numpy()
    )
    term_ids = term_ids.reshape(1 + len(_STEM_LENGTHS), len(batch.plain))
    word_scores, *stem_scores = (
        table[ids[batch.codes], word_folds] for ids in term_ids
    )
    is_insult = batch.each_word(pc.is_in(batch.plain, pa.array(INSULTS)))
    word_scores = np.maximum(word_scores, is_insult)
    term_scores = np.maximum.reduce([word_scores, *stem_scores])

    features = {"words": lengths}
    rates = {"insult": is_insult}
    for kind, evidence in (("term", term_scores), ("word", word_scores)):
        # Avoid a raw sum of weak evidence, which accumulates by chance in long texts.
        rates[f"strong_{kind}"] = evidence >= _STRONG_EVIDENCE
        features[f"strong_{kind}s"] = sum_by_text(rates[f"strong_{kind}"])
        features[f"top_{kind}"], features[f"top_{kind}s"] = _aggregate_top_evidence(
            evidence, text_ids, len(texts)
        )
        features[f"{kind}_density"] = (
            np.bincount(text_ids, evidence**2, len(texts)) / lengths
        )

    is_second_person = batch.each_word(pc.is_in(batch.plain, pa.array(SECOND_PERSON)))
    is_obfuscated = batch.each_word(batch.is_disguised)
    features["second_person_proximity"] = _second_person_proximity(
        term_scores, is_second_person, text_ids, len(texts)
    )
    rates |= {
        "second_person": is_second_person,
        "capital": batch.each_word(pc.utf8_is_upper(batch.written)),
        "punctuation": _count_punctuation(batch.written)[batch.codes],
        "exclamation": batch.each_word(pc.count_substring(batch.written, "!")),
        "disguise": is_obfuscated,
        "disguised_hit": is_obfuscated & rates["strong_term"],
    }
    return features | {
        f"{name}_rate": sum_by_text(values) / lengths for name, values in rates.items()
    }


def _aggregate_top_evidence(
    evidence: np.ndarray, text_ids: np.ndarray, texts: int
) -> list[np.ndarray]:
    """Return each text's highest evidence score and the sum of its top three scores."""
    hits = np.flatnonzero(evidence)
    hits = hits[np.lexsort((-evidence[hits], text_ids[hits]))]
    ranks = np.arange(len(hits)) - np.searchsorted(text_ids[hits], text_ids[hits])
    return [
        np.bincount(text_ids[hits], evidence[hits] * (ranks < k), texts) for k in (1, 3)
    ]


def _count_punctuation(words: pa.Array) -> np.ndarray:
    offsets, data = utf8_buffers(words)
    positions = np.flatnonzero(_IS_PUNCTUATION[np.frombuffer(data, np.uint8)])
    return np.diff(np.searchsorted(positions, offsets))


def _second_person_proximity(
    evidence: np.ndarray, is_second_person: np.ndarray, text_ids: np.ndarray, texts: int
) -> np.ndarray:
    """Return each text's maximum ratio of evidence to word distance from a second-person form."""
    max_proximity = np.zeros(texts)
    hits = np.flatnonzero(evidence)
    mentions = np.flatnonzero(is_second_person)
    for offset in (-1, 0) if len(mentions) else ():
        nearest = mentions.take(np.searchsorted(mentions, hits) + offset, mode="clip")
        proximity = evidence[hits] / np.maximum(np.abs(nearest - hits), 1)
        np.maximum.at(
            max_proximity,
            text_ids[hits],
            proximity * (text_ids[nearest] == text_ids[hits]),
        )
    return max_proximity


def _find_separator_boundaries(data: np.ndarray) -> np.ndarray:
    is_separator = _IS_SEPARATOR[data]
    return is_separator & ~np.roll(is_separator, 1)


def _deobfuscate_word(word: str) -> str:
    return _REPEATED_CHARS.sub(r"\1", word.translate(_DEOBFUSCATION_TABLE))
