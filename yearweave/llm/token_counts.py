"""Count unigram-model tokens without materializing them.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. The Viterbi recurrence
then tracks only the best score and its piece count, so no lattice or backtracking is needed.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearweave.llm import blocks
from yearweave.llm.corpus import repartition_if_small, text_or_empty

# The vocabulary's space symbol, and the penalty for unknown characters relative to the lowest score.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0

_CHUNK_BYTES = 4 * 2**20


class Vocabulary(NamedTuple):
    """The pieces of a unigram model with their scores."""

    scores: dict[str, float]
    byte_fallback: bool = False
    """If true, unknown characters count as one token per byte; otherwise as one token per run."""

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load the non-special pieces and their scores from a SentencePiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        return cls(scores, any(map(model.is_byte, ids)))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`: the number of pieces in the best-scoring segmentation of each text.

    Each text is prefixed with a space but not otherwise normalized. Ties at a position are broken
    in favor of the longest last piece, as in the SentencePiece and tokenizers libraries. A null or
    empty text has no tokens. Rows are counted independently of each other.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(Vocabulary(*broadcast_vocabulary.value))
        for texts in batches:
            chunks = blocks.iter_text_blocks(
                [pa.record_batch({"text": texts})], _CHUNK_BYTES
            )
            yield pa.array(
                np.concatenate([counter.count_texts(chunk["text"]) for chunk in chunks])
            )

    return repartition_if_small(docs).withColumn(
        "n_tokens", count_tokens_udf(text_or_empty())
    )


class PieceCounter:
    """Counts the pieces in texts by splitting them into independent segments.

    If two bytes are never adjacent within a piece, every segmentation has a boundary between them.
    Texts are split at these boundaries, and the count for each distinct segment is cached.
    """

    def __init__(self, vocabulary: Vocabulary):
        valid_pieces = (
            (piece, score)
            for piece, score in vocabulary.scores.items()
            if " " not in piece
        )
        scores = {
            piece.replace(_SPACE_MARK, " "): score for piece, score in valid_pieces
        }
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._is_cut = self._certain_cuts(scores).ravel()
        self._cache = blocks.WordCache(self.count_segment, pa.int64())

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the number of pieces in each text."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        data, bounds = blocks.flatten_to_bytes(prefixed)
        is_boundary = np.pad(
            self._is_cut[(data[:-1].astype(np.uint16) << 8) | data[1:]], 1
        )
        is_boundary[bounds] = True
        split_points = np.flatnonzero(is_boundary)
        segments = blocks.encode_words(
            data, split_points[:-1], split_points[1:], bounds
        )
        counts = self._cache.results(segments.vocabulary).to_numpy()
        totals = np.diff(
            blocks.counts_to_offsets(counts[segments.codes])[segments.bounds]
        )
        return np.where(blocks.lengths(texts) > 0, totals, 0)

    def count_segment(self, segment: str) -> int:
        """Count the pieces on the Viterbi path. Matches with the same end are seen longest first."""
        matches = self._automaton.iter(segment)
        if not self._alphabet.issuperset(segment):
            matches = heapq.merge(
                matches, self._unknown_characters(segment), key=itemgetter(0)
            )

        # (score, piece count, ends with unknown) by end position; index -1 is the empty prefix.
        best = [(-math.inf, 0, False)] * len(segment) + [(0.0, 0, False)]
        for end, (length, score, n_pieces) in matches:
            prev_score, prev_count, prev_is_unknown = best[end - length]
            if (total_score := prev_score + score) > best[end][0]:
                best[end] = (
                    total_score,
                    prev_count + (n_pieces or not prev_is_unknown),
                    not n_pieces,
                )
        return best[len(segment) - 1][1]

    def _unknown_characters(
        self, segment: str
    ) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Yield matches for out-of-vocabulary characters, with zero pieces if they can be merged."""
        for position, character in enumerate(segment):
            if character not in self._alphabet:
                n_bytes = len(character.replace(" ", _SPACE_MARK).encode())
                yield position, (
                    1,
                    self._unknown_score,
                    n_bytes if self._byte_fallback else 0,
                )

    def _certain_cuts(self, pieces: dict[str, float]) -> np.ndarray:
        is_boundary = np.ones((256, 256), bool)
        if not self._byte_fallback:
            # Adjacent unknown characters merge, so a boundary needs a known character on one side.
            maybe_unknown = np.array(
                [n > 127 or chr(n) not in self._alphabet for n in range(256)]
            )
            is_boundary[np.ix_(maybe_unknown, maybe_unknown)] = False
        # Never split before a UTF-8 continuation byte.
        is_boundary[:, 0x80:0xC0] = False
        for byte_pair in {
            pair for piece in pieces for pair in pairwise(piece.encode())
        }:
            is_boundary[byte_pair] = False
        return is_boundary
