"""Compute token counts for a unigram tokenizer without materializing the tokens.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. A Viterbi pass tracks
the best score and its token count at each position, so no lattice or backtracking is needed.
Each task does this once per distinct word.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor

from carequorum.llm.batches import WordCache, Words, before_blanks, map_texts

# SentencePiece's space marker, and its penalty for unknown characters relative to the lowest score.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """The pieces, scores and normalisation rules of a SentencePiece model file.

    Scores are interpreted as unigram log-probabilities regardless of the file's model type.
    """

    model: bytes

    @classmethod
    def load(cls, path: str) -> "UnigramVocabulary":
        return cls(Path(path).read_bytes())

    def count(self, text: Column | str) -> Column:
        """Return the token count of each text, or 0 for null or empty text.

        As in SentencePiece, ties between segmentations are broken by the longest last piece, then
        the longest preceding piece. Scores are summed in double precision. An out-of-vocabulary
        character counts as one token per UTF-8 byte if the model has byte fallback; otherwise, a
        run of them is one token. Control symbols such as ``<s>`` are treated as plain text.
        """
        return map_texts(text, lambda: _TokenCounter(self.model), "long")


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return one ``(doc_id, n_tokens)`` row per input row, including duplicates and null ids.

    Null and empty texts have no tokens. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return docs.select("doc_id", vocabulary.count("text").alias("n_tokens"))


class _TokenCounter:
    def __init__(self, model: bytes):
        self._processor = sp = SentencePieceProcessor(model_proto=model)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        scores = {
            sp.id_to_piece(i).replace(_SPACE_MARKER, " "): sp.get_score(i)
            for i in range(len(sp))
            if not any(is_special(i) for is_special in special_checks)
        }
        self._has_bytes = sp.is_byte(sp.piece_to_id("<0x00>"))
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()

        # Words can be counted independently if no piece or run of unknowns spans a word boundary.
        no_piece_splits = len(
            Words.cut(pa.array(list(scores)), before_blanks).values
        ) == len(scores)
        is_separable = no_piece_splits and (self._has_bytes or " " in scores)
        self._cut_bytes = (
            [] if not is_separable else [0x20, 0x0A] if self._has_bytes else [0x20]
        )
        self._counts_of = WordCache(self._count_words, pa.int64())

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalize = self._processor.normalize
        normalized = [
            normalize(text).replace(_SPACE_MARKER, " ") for text in texts.to_pylist()
        ]
        words = Words.cut(pa.array(normalized, pa.large_string()), self._cuts)
        return pa.array(words.totals(self._counts_of(words.values).to_numpy()))

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return before_blanks(data) & np.isin(data, self._cut_bytes, kind="sort")

    def _count_words(self, words: pa.Array) -> pa.Array:
        return pa.array(
            map(self._viterbi, words.to_numpy(zero_copy_only=False)), pa.int64()
        )

    def _viterbi(self, word: str) -> int:
        # Index i is the prefix ending at character i; index -1 is the empty prefix.
        best_scores = [-np.inf] * len(word) + [0.0]
        token_counts = [0] * (len(word) + 1)
        last_unknown = None
        for end, (length, score, num_tokens) in self._matches(word):
            score += best_scores[end - length]
            if score > best_scores[end]:
                if not num_tokens:
                    num_tokens = int(last_unknown != end - 1)
                    last_unknown = end
                best_scores[end] = score
                token_counts[end] = token_counts[end - length] + num_tokens
        return token_counts[-2]

    def _matches(self, word: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Return ``(end, (length, score, num_tokens))`` matches ordered by end, longest first.

        A token count of 0 marks an unknown character that starts or extends a run.
        """
        matches = self._automaton.iter(word)
        if self._characters.issuperset(word):
            return matches
        unknown_matches = [
            (end, (1, self._unknown_score, len(character.encode()) * self._has_bytes))
            for end, character in enumerate(word)
            if character not in self._characters
        ]
        return heapq.merge(matches, unknown_matches, key=itemgetter(0))
