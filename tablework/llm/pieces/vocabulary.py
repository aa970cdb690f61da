"""SentencePiece vocabulary stored as arrays for batch matching and decoding."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tablework.llm import arrays

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_UNKNOWN_TEXT = " ⁇ "


class Vocabulary:
    """Pieces stored as UTF-8 bytes, with the model's space marker replaced by a plain space.

    Texts are matched without the model's normalisation, and out-of-vocabulary characters fall back to byte pieces.
    Every text therefore round-trips exactly, even if it contains the space marker itself.

    Unigram model scores are log-probabilities. BPE models only rank their pieces, so probabilities are derived from
    each piece's position in the vocabulary using Zipf's law.
    """

    def __init__(self, model_file: str | None = None):
        """Load ``model_file``, defaulting to :data:`DEFAULT_MODEL` in the ``TOKENIZER_DIR`` directory."""
        model = SentencePieceProcessor(
            model_file=model_file
            or str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        )
        ids = range(len(model))
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                "The model has no byte pieces, so it cannot spell every text."
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        piece_texts = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            for piece_id in regular_ids
        }
        piece_bytes = [piece_texts.get(piece_id, "").encode() for piece_id in ids]
        self._build_trie({piece_id: piece_bytes[piece_id] for piece_id in regular_ids})
        for byte, piece_id in enumerate(self.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        piece_bytes[model.unk_id()] = _UNKNOWN_TEXT.encode()

        self.unknown_id = model.unk_id()
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.lengths = np.array(list(map(len, piece_bytes)), np.int32)
        self.is_character = np.array(
            [len(piece_texts.get(piece_id, "")) == 1 for piece_id in ids]
        )
        self.prefix = (
            " " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARKER) else ""
        )

        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        zipf = 1 / np.arange(1, len(ids) + 1)
        self.log_probabilities = (
            np.log(zipf / zipf.sum()) if np.all(scores == np.round(scores)) else scores
        )

    def _build_trie(self, piece_bytes: dict[int, bytes]) -> None:
        """Build a trie where transition ``s`` maps node ``steps[s] // 256`` to ``s + 1`` on byte ``steps[s] % 256``."""
        transitions: dict[int, int] = {}
        terminals = {}
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, 0x80:0xC0] = True
        for piece_id, piece in piece_bytes.items():
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminals[node - 1] = piece_id
        byte_pairs = {
            pair for piece in piece_bytes.values() for pair in zip(piece, piece[1:])
        }
        self.joinable[tuple(zip(*byte_pairs))] = True
        self.steps = np.array(list(transitions))
        self.piece_after_step = np.array(
            [terminals.get(i, -1) for i in range(len(transitions))], np.int32
        )

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode id lists to bytes, stripping the leading space added by encoding. Invalid ids decode as unknown."""
        ids, offsets = arrays.flatten_lists(id_lists)
        ids = ids.fill_null(self.unknown_id).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self.lengths)), ids, self.unknown_id
        )
        data, piece_offsets = arrays.flatten_bytes(self.spellings.take(valid_ids))
        texts = arrays.binary_array(data, piece_offsets[offsets])
        stripped = pc.binary_replace_slice(texts, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(texts, self.prefix), stripped, texts)
