"""A SentencePiece model stored as lookup tables over UTF-8 bytes, small enough to serialise with every task."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wattledger.llm.arrays import to_binary_array, concat_ranges, get_string_buffers

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"


class Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback, interpreted as a unigram language model.

    ``path`` defaults to ``DEFAULT_MODEL`` in the directory set by ``TOKENIZER_DIR``; executors do not need the file.
    A unigram model's scores are its log probabilities. A BPE model only ranks its pieces, so their probabilities
    are derived from the ranks using Zipf's law. Text is never normalised, since normalisation is not reversible.
    """

    def __init__(self, path: str | None = None):
        model = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        self.byte_pieces = np.array(
            [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)], np.int32
        )
        if not all(model.is_byte(self.byte_pieces.tolist())):
            raise ValueError("a model without byte fallback cannot encode every text")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_pieces = [
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        ]
        surfaces = {
            piece: model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in normal_pieces
        }
        byte_surfaces = {
            piece: bytes([value])
            for value, piece in enumerate(self.byte_pieces.tolist())
        }
        all_surfaces = surfaces | byte_surfaces
        self.surfaces = pa.array(
            [all_surfaces.get(piece, b"") for piece in range(len(model))],
            pa.large_binary(),
        )
        self.prefix = (
            " " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else ""
        )

        scores = np.array(model.get_score(normal_pieces))
        if np.all(scores == np.round(scores)):
            zipf_weights = 1 / np.arange(1, len(normal_pieces) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.log_probs = np.full(len(model), scores.min())
        self.log_probs[normal_pieces] = scores

        self._inside_piece = np.zeros((256, 256), bool)
        byte_pairs = {
            pair
            for surface in surfaces.values()
            for pair in zip(surface, surface[1:], strict=False)
        }
        self._inside_piece[tuple(np.array(list(byte_pairs)).T)] = True
        self._inside_piece[:, 0x80:0xC0] = True
        self.endings = SuffixTrie(surfaces)

    def pretokenize(self, texts: pa.Array) -> "Pretokens":
        """Split texts at character boundaries that no piece can span, which preserves all possible segmentations."""
        texts = texts.fill_null("")
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self.prefix),
        )
        data, text_offsets = get_string_buffers(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inside_piece.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        return Pretokens(data, np.flatnonzero(is_boundary), text_offsets)

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text. Control pieces produce no output, and invalid UTF-8 becomes U+FFFD."""
        data, offsets = get_string_buffers(
            self.surfaces.take(pieces.values).fill_null(b"")
        )
        text_bytes = pc.if_else(
            pieces.is_valid(),
            to_binary_array(data, offsets[pieces.offsets.to_numpy()]),
            None,
        )
        texts = [
            text and text.decode(errors="replace").removeprefix(self.prefix)
            for text in text_bytes.to_pylist()
        ]
        return pa.array(texts, pa.string())


class Pretokens:
    """The dictionary-encoded pre-tokens of a slice of texts, in order.

    ``ids`` holds each pre-token's index in ``distinct``, and ``rows`` the index of its text. ``offsets`` and
    ``text_offsets`` are the byte offsets of the pre-tokens and the texts, respectively.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, text_offsets: np.ndarray):
        encoded = to_binary_array(data, offsets).dictionary_encode()
        self.distinct = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.offsets = offsets
        self.text_offsets = text_offsets
        self.counts = np.diff(np.searchsorted(offsets, text_offsets))
        self.rows = np.repeat(np.arange(len(self.counts)), self.counts)


class SuffixTrie:
    """A trie of reversed pieces, used to find all pieces that end at a given position. State 0 is the root.

    ``piece`` maps each state to the piece it completes, or -1. Transitions are stored in one flat table, where each
    state owns the range from its lowest child byte to its highest.
    """

    def __init__(self, surfaces: dict[int, bytes]):
        suffixes = {
            surface[start:]
            for surface in surfaces.values()
            for start in range(len(surface))
        }
        states = {
            suffix: state for state, suffix in enumerate([b"", *sorted(suffixes)])
        }
        self.piece = np.full(len(states), -1, np.int32)
        self.piece[[states[surface] for surface in surfaces.values()]] = list(surfaces)

        children, parents, labels = np.array(
            [(states[suffix], states[suffix[1:]], suffix[0]) for suffix in suffixes]
        ).T
        min_labels = np.full(len(states), 255)
        max_labels = np.zeros(len(states), int)
        np.minimum.at(min_labels, parents, labels)
        np.maximum.at(max_labels, parents, labels)
        widths = np.maximum(max_labels - min_labels + 1, 0)
        self._base = (256 + np.cumsum(widths) - widths - min_labels).astype(np.int32)
        self._child, self._owner = np.zeros((2, widths.sum() + 512), np.int32)
        self._child[self._base[parents] + labels] = children
        self._owner[concat_ranges(self._base + min_labels, widths)] = np.repeat(
            np.arange(len(states)), widths
        )

    def step(self, states: np.ndarray, preceding_bytes: np.ndarray) -> np.ndarray:
        """Return each next state after consuming the preceding byte, or 0 if no piece has that suffix."""
        slots = self._base[states] + preceding_bytes
        return self._child[slots] * (self._owner[slots] == states)
