"""Load a SentencePiece BPE model and precompute the tables for left-to-right encoding.

BPE merges the highest-scoring adjacent pair first, regardless of its position. However, dropping the last piece of an
encoding gives the encoding of the remaining prefix, so it is enough to know the *last* piece of every prefix.

A piece is always merged from the same left and right parts. It can end a prefix if, in the prefix that excludes its
right part, its left part was formed at the end and was not consumed by an earlier merge. The longest piece that meets
this condition is the last piece. Each piece is assigned a sort position (``place``) that reduces the condition to a
range check: a piece is followed by the pieces that have it as their right part, in reverse merge order.
"""

import os
from bisect import bisect_left
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillworks.llm.words import EncodedWords, to_flat_bytes, segment_ids

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
NO_POSITION = -1


class Piece(NamedTuple):
    """A piece, valid where the last piece ``right_length`` characters earlier has a ``place`` in ``[low, high)``."""

    text: str
    id: int
    place: int
    right_length: int
    low: int
    high: int


class PieceModel(NamedTuple):
    """The ``Piece`` rows that encoding can produce, the 256 byte fallback ids, and the decoded bytes of each id."""

    pieces: pa.Table
    byte_ids: list[int]
    surfaces: list[bytes]


class Segmenter:
    """Lookup tables that a task uses to split texts into words and find the last piece of each prefix."""

    def __init__(self, pieces: pa.Table) -> None:
        data, offsets = to_flat_bytes(pieces["text"].combine_chunks())
        no_split = np.zeros((256, 256), bool)
        within_piece = np.diff(segment_ids(offsets)) == 0
        no_split[:, 0x80:0xC0] = no_split[
            data[:-1][within_piece], data[1:][within_piece]
        ] = True
        self._pieces = pieces
        self._cuts_between = ~no_split.ravel()
        self._automaton = None

    def words(self, texts: pa.Array, max_bytes: int | None = None) -> EncodedWords:
        """Prepend the model's leading space and split each text between characters that are never adjacent in a piece.

        The resulting words can be encoded independently. Words longer than ``max_bytes`` are split further at token
        boundaries, which also preserves the encoding. Empty or null text produces no words.
        """
        texts = pc.replace_substring(texts.fill_null(""), SPACE_MARK, " ").cast(
            pa.string()
        )
        data, offsets = to_flat_bytes(
            pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts_between.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        if max_bytes and len(
            long_words := np.flatnonzero(np.diff(boundaries) > max_bytes)
        ):
            for start, end in zip(boundaries[long_words], boundaries[long_words + 1]):
                is_boundary[start + self._token_starts(data[start:end])] = True
            boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return EncodedWords.of(words, np.searchsorted(boundaries, offsets))

    def last_piece_lengths(self, text: str) -> list[int]:
        """Return the length of the last piece of each non-empty prefix, or 0 where byte fallback applies."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for piece, _, *check_fields in zip(
                *(column.to_numpy().tolist() for column in self._pieces.columns)
            ):
                self._automaton.add_word(piece, (len(piece), *check_fields))
            self._automaton.make_automaton()
        # Index -1 represents the empty prefix. The automaton yields matches with the same end index longest first.
        positions = [NO_POSITION] * (len(text) + 1)
        lengths = [0] * len(text)
        for end, (length, position, right_length, low, high) in self._automaton.iter(
            text
        ):
            if not lengths[end] and low <= positions[end - right_length] < high:
                positions[end], lengths[end] = position, length
        return lengths

    def _token_starts(self, word: np.ndarray) -> np.ndarray:
        lengths = self.last_piece_lengths(word.tobytes().decode())
        starts = [len(lengths)]
        while starts[-1]:
            starts.append(starts[-1] - (lengths[starts[-1] - 1] or 1))
        return np.flatnonzero(word & 0xC0 != 0x80)[starts[1:]]


def load_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model from ``path``, defaulting to ``$TOKENIZER_DIR/piece_bpe_32k.model``.

    The file is read once, on the driver. It must contain a BPE model with byte fallback that prepends a space and
    applies no other normalization. Any other model raises ``ValueError``.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a SentencePiece model, or set TOKENIZER_DIR")
    return _parse_model(
        Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
    )


@lru_cache(maxsize=2)
def _parse_model(serialized: bytes) -> PieceModel:
    processor = SentencePieceProcessor(model_proto=serialized)
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if (
        not all(map(processor.is_byte, byte_ids))
        or processor.normalize("Aﬁ  \n") != "▁Aﬁ▁▁\n"
    ):
        raise ValueError(
            "the model must fall back to bytes, put a space before a text and leave it unchanged"
        )
    surfaces, ids, scores = [], {}, {}
    for piece_id in range(processor.get_piece_size()):
        text = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
        if processor.is_byte(piece_id):
            surfaces.append(bytes([byte_ids.index(piece_id)]))
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(processor.decode([piece_id]).encode())
        else:
            surfaces.append(text.encode())
            ids[text], scores[text] = piece_id, processor.get_score(piece_id)
    merges = {text: _find_last_merge(text, scores) for text in ids if len(text) > 1}
    for text, parts in merges.items():
        if len(parts) != 2 or any(
            part not in ids or len(part) > 1 and scores[part] < scores[text]
            for part in parts
        ):
            raise ValueError(
                f"not a plain BPE model: the piece {text!r} is not the merge of two earlier pieces"
            )
    columns = zip(*_order_pieces(ids, scores, merges))
    return PieceModel(pa.table(dict(zip(Piece._fields, columns))), byte_ids, surfaces)


def _find_last_merge(text: str, scores: dict[str, float]) -> list[str]:
    """Apply BPE merges to ``text`` (highest score first, leftmost on ties) until two parts remain or none can merge."""
    parts = list(text)
    while len(parts) > 2:
        pair_scores = [
            scores.get(left + right, -np.inf) for left, right in zip(parts, parts[1:])
        ]
        if max(pair_scores) == -np.inf:
            break
        best_index = pair_scores.index(max(pair_scores))
        parts[best_index : best_index + 2] = [parts[best_index] + parts[best_index + 1]]
    return parts


def _order_pieces(
    ids: dict[str, int], scores: dict[str, float], merges: dict[str, list[str]]
) -> list[Piece]:
    """Sort pieces by the chain of merges that builds each one from its last character."""
    chains: dict[str, tuple] = {}
    for text in sorted(ids, key=len):
        chains[text] = (
            *(chains[merges[text][1]] if text in merges else ()),
            (scores[text], ids[text]),
        )
    sorted_chains = sorted(chains.values())
    pieces = []
    for position, text in enumerate(sorted(ids, key=chains.get)):
        if text in merges:
            left, right = merges[text]
            upper_bound = bisect_left(
                sorted_chains, (*chains[left], (scores[text], -1))
            )
            pieces.append(
                Piece(
                    text,
                    ids[text],
                    position,
                    len(right),
                    bisect_left(sorted_chains, chains[left]),
                    upper_bound,
                )
            )
        else:
            pieces.append(
                Piece(text, ids[text], position, 1, NO_POSITION, len(sorted_chains))
            )
    return pieces
