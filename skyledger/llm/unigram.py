"""SentencePiece unigram encoding (Viterbi search) and decoding.

Encoding picks the segmentation with the highest sum of log scores (Kudo, "Subword regularization", 2018). Texts
are not normalised: each is prefixed with a space, spaces are represented by the marker U+2581, and
out-of-vocabulary characters use byte fallback. The encode/decode round trip is therefore lossless.
"""

import math
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    chunk_slices,
    run_offsets,
    from_utf8_buffers,
    text_chunk_slices,
    to_utf8_buffers,
)
from skyledger.llm.trie import DoubleArrayTrie
from skyledger.llm.word_cache import WordCache

_MARKER = "▁"
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
_FALLBACK_PENALTY = 10.0
_PORTION_BYTES = 2**21


def _zipf_scores(scores: Sequence[float | None]) -> list[float | None]:
    """Return Zipf's law log probabilities for pieces sorted by descending frequency."""
    ranks = np.cumsum([score is not None for score in scores])
    harmonic = sum(1 / rank for rank in range(1, ranks[-1] + 1))
    return [
        None if score is None else -math.log(rank * harmonic)
        for score, rank in zip(scores, ranks)
    ]


class UnigramModel:
    """A unigram tokenizer in which a piece's id is its index in the vocabulary.

    Normal pieces have a log score. Special pieces have ``None``: the 256 required byte pieces ``<0x00>`` to
    ``<0xFF>``, and control pieces such as ``</s>``, which are never emitted and decode to an empty string.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float | None]):
        self.pieces = list(pieces)
        self.scores = list(scores)
        self._byte_ids = np.full(256, -1, np.int32)
        surfaces, surface_to_id = [], {}
        for piece_id, (piece, score) in enumerate(zip(pieces, scores, strict=True)):
            if score is not None:
                surfaces.append(piece.replace(_MARKER, " ").encode())
                surface_to_id[surfaces[-1]] = piece_id
            elif byte_match := _BYTE_PIECE.fullmatch(piece):
                surfaces.append(bytes.fromhex(byte_match[1]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            else:
                surfaces.append(b"")
        if self._byte_ids.min() < 0:
            raise ValueError("The vocabulary must have a piece for every byte.")
        self._surfaces = pa.array(surfaces, pa.binary())
        self._trie = DoubleArrayTrie(surface_to_id)
        fallback_score = (
            min((score for score in scores if score is not None), default=0.0)
            - _FALLBACK_PENALTY
        )
        self._scores = np.array(
            [fallback_score if score is None else score for score in scores]
        )
        self._separators = (
            b""
            if any(b" " in surface.lstrip(b" ") for surface in surface_to_id)
            else b" "
        )

    @classmethod
    def load(cls, path: str) -> Self:
        """Load the vocabulary from a SentencePiece model file.

        BPE models store integer merge ranks instead of log probabilities, so their pieces are scored by
        applying Zipf's law to the vocabulary order.
        """
        processor = SentencePieceProcessor(model_file=path)
        ids = list(range(len(processor)))
        special_mask = map(
            any,
            zip(
                processor.is_byte(ids),
                processor.is_control(ids),
                processor.is_unknown(ids),
            ),
        )
        scores = [
            None if is_special else score
            for score, is_special in zip(processor.get_score(ids), special_mask)
        ]
        are_ranks = all(score is None or score.is_integer() for score in scores)
        return cls(
            processor.id_to_piece(ids), _zipf_scores(scores) if are_ranks else scores
        )

    def _lattice(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lattice edges: the start, end and id of every matching piece, shortest first."""
        is_end = np.zeros(len(data) + 1, bool)
        is_end[offsets] = True
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_widths = np.zeros(len(data), np.int8)
        char_widths[char_starts] = np.diff(char_starts, append=len(data))
        has_piece, edges = np.zeros(len(data), bool), []
        for length, starts, ids in self._trie.matches(data, is_end):
            has_piece[starts[char_widths[starts] == length]] = True
            edges.append((starts, starts + length, ids))
        fallback_starts = np.flatnonzero(
            np.repeat(~has_piece[char_starts], char_widths[char_starts])
        )
        edges.insert(
            0,
            (
                fallback_starts,
                fallback_starts + 1,
                self._byte_ids[data[fallback_starts]],
            ),
        )
        return tuple(np.concatenate(column, dtype=np.int32) for column in zip(*edges))

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Return the ids of each string's best segmentation, without preprocessing. Ties favour longer later pieces.

        Every path crosses the positions that no piece spans, so the search is vectorised over the spans between them.
        """
        data, offsets = to_utf8_buffers(words)
        starts, ends, ids = self._lattice(data, offsets)
        positions = np.arange(len(data) + 1, dtype=np.int32)
        max_ends = positions.copy()
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) == positions
        depth = positions - np.maximum.accumulate(positions * is_boundary)

        steps = depth.astype(np.min_scalar_type(depth.max())).take(starts)
        order = np.argsort(steps, kind="stable")
        best_scores = np.full(len(positions), -np.inf)
        backpointers = np.zeros(len(positions), np.int64)
        for lo, hi in pairwise(run_offsets(steps.take(order)).tolist()):
            # These edges start from a single position in each span, so their end positions are unique.
            edges = order[lo:hi]
            path_scores = self._scores.take(ids.take(edges)) + (
                best_scores.take(starts.take(edges)) if lo else 0.0
            )
            improved = np.flatnonzero(path_scores > best_scores.take(ends.take(edges)))
            targets = ends.take(edges.take(improved))
            best_scores[targets], backpointers[targets] = path_scores.take(
                improved
            ), edges.take(improved)

        ids_by_start = np.full(len(data), -1, np.int32)
        cursors = np.flatnonzero(is_boundary)[1:]
        while len(cursors):
            edges = backpointers[cursors]
            cursors = starts[edges]
            ids_by_start[cursors] = ids[edges]
            cursors = cursors[~is_boundary[cursors]]
        return to_list_array(
            lengths_to_offsets(ids_by_start >= 0)[offsets],
            ids_by_start[ids_by_start >= 0],
        )

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Encode batches of texts into piece ids, yielding batches of bounded size."""
        cache = WordCache(self.segment, self._separators)
        for batch in batches:
            texts = batch.cast(pa.string()).fill_null("")
            for chunk in text_chunk_slices(texts, _PORTION_BYTES):
                prefix = pc.if_else(pc.equal(texts[chunk], ""), "", " ")
                yield cache.encode(
                    pc.binary_join_element_wise(prefix, texts[chunk], "")
                )

    def decode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Decode batches of id lists into texts, yielding batches of bounded size."""
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            for chunk in chunk_slices(lengths + 1, _PORTION_BYTES):
                data, offsets = to_utf8_buffers(
                    self._surfaces.take(batch[chunk].flatten())
                )
                raw = from_utf8_buffers(
                    data, offsets[lengths_to_offsets(lengths[chunk])], pa.binary()
                ).to_pylist()
                yield pa.array(
                    [text.removeprefix(b" ").decode(errors="replace") for text in raw],
                    pa.string(),
                )


def encode_documents(
    docs: DataFrame, model: UnigramModel, output: str = "ids"
) -> DataFrame:
    """Encode ``text`` into piece ids in column ``output``, replacing any existing column of that name.

    Null or empty texts produce no ids, and long texts are not truncated. A literal marker character uses byte
    fallback, so it is not mistaken for a space. Rows are encoded independently, regardless of their id and without
    deduplication. Empty input returns an empty DataFrame.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return model.encode(batches)

    # Marked nondeterministic only to stop Catalyst from re-evaluating the UDF for each reference to the ids.
    return docs.withColumn(
        output, F.arrow_udf(encode, "array<int>").asNondeterministic()("text")
    )


def decode_documents(
    df: DataFrame, model: UnigramModel, ids_col: str = "ids", output: str = "text"
) -> DataFrame:
    """Decode ``ids_col`` into text in column ``output``, replacing any existing column of that name.

    A null or empty list decodes to an empty string. Null ids and control pieces are skipped, and invalid UTF-8
    becomes U+FFFD. An out-of-range id raises an error, since it must have come from a different model.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return model.decode(batches)

    return df.withColumn(output, F.arrow_udf(decode, "string")(ids_col))
