"""Represent a SentencePiece model as the weights of a best-path (Viterbi) problem.

A segmentation is a path of pieces, and the encoding is the path with the highest total score. For
a unigram model this holds by definition. For a BPE model, one piece may follow another only if
encoding their concatenation yields exactly those two pieces. Exactly one path satisfies this, and
it is the one BPE merging produces (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). The same max-plus recurrence therefore reproduces the model's token ids for both model types.
"""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

DEFAULT_MODEL = "piece_bpe_32k.model"

_PIECE_TYPE = ModelProto.SentencePiece
_SPACE = "▁"
_CODE_POINTS = 1 << 21
# An unknown character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1_000_003


@dataclass
class Vocabulary:
    """The model data that tasks need, with a size fixed by the model file.

    `ids` holds the pieces that can match text. An out-of-vocabulary character falls back to its
    UTF-8 bytes if the model has byte pieces, and otherwise to a single unknown id. The unknown id
    also serves as the "no previous piece" sentinel at the start of a text.
    """

    serialized_model: bytes
    ids: dict[str, int]
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    unknown_id: int
    adds_space: bool
    is_bpe: bool

    def __post_init__(self):
        self.lengths = np.ones(len(self.scores), np.int64)
        self.lengths[list(self.ids.values())] = list(map(len, self.ids))
        self.max_length = int(self.lengths.max())
        self._index_pieces()
        if self.is_bpe:
            self._index_merges()

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalisation and whitespace escaping. Null texts become empty."""
        normalized = map(self._normalizer.normalize, texts.fill_null("").to_pylist())
        return pa.array(list(normalized), pa.string())

    def extend_backwards(
        self, suffix_ids: np.ndarray, code_points: np.ndarray
    ) -> np.ndarray:
        """Prepend a character to each suffix and return the new suffix id, or 0 if no piece has it.

        Id 0 is the empty suffix. `piece_of_suffix` identifies the suffixes that are whole pieces.
        """
        return self._suffixes.get_indexer(suffix_ids * _CODE_POINTS + code_points) + 1

    def step_weights(
        self, previous_ids: np.ndarray, piece_ids: np.ndarray
    ) -> np.ndarray:
        """Return the transition weight from each of `previous_ids` to the matching `piece_ids`."""
        if not self.is_bpe:
            return self.scores[piece_ids]
        pair_keys = previous_ids.astype(np.int64) * len(self.scores) + piece_ids
        slots = pair_keys % _PAIR_CACHE_SIZE
        cache_entries = self._verdicts[slots]
        if len(misses := np.flatnonzero(cache_entries >> 1 != pair_keys)):
            codes, unique_keys = pd.factorize(pair_keys[misses])
            is_compatible = self._stay_apart(*np.divmod(unique_keys, len(self.scores)))
            self._verdicts[slots[misses]] = cache_entries[misses] = (
                2 * pair_keys[misses] + is_compatible[codes]
            )
        return np.where(cache_entries & 1, self.scores[piece_ids], -np.inf)

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized_model)

    @cached_property
    def _verdicts(self) -> np.ndarray:
        """Fixed-size cache whose entries are twice the pair key, plus 1 if the pair is compatible."""
        return np.full(_PAIR_CACHE_SIZE, -1)

    def _index_pieces(self) -> None:
        suffix_ids, transitions = {"": 0}, []
        # `joined` marks the byte pairs that can be adjacent within a character or a piece.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for piece in self.ids:
            for start in reversed(range(len(piece))):
                if piece[start:] not in suffix_ids:
                    suffix_ids[piece[start:]] = len(suffix_ids)
                    transitions.append(
                        suffix_ids[piece[start + 1 :]] * _CODE_POINTS
                        + ord(piece[start])
                    )
        for pair in {pair for piece in self.ids for pair in pairwise(piece.encode())}:
            self.joined[pair] = True
        self._suffixes = pd.Index(transitions, np.int64)
        self.piece_of_suffix = np.array(
            [self.ids.get(suffix, -1) for suffix in suffix_ids], np.int32
        )

    def _index_merges(self) -> None:
        """Index the mergeable pairs, and the two halves and score of each piece's final merge."""
        vocab_size = len(self.scores)
        merge_scores = {
            self.ids[piece[:split]] * vocab_size
            + self.ids[piece[split:]]: self.scores[piece_id]
            for piece, piece_id in self.ids.items()
            for split in range(1, len(piece))
            if piece[:split] in self.ids and piece[split:] in self.ids
        }
        self._merge_pairs = pd.Index(list(merge_scores), np.int64)
        self._merge_scores = np.array([*merge_scores.values(), -np.inf])
        self._halves = np.zeros((2, vocab_size), np.int64)
        self._formed_at = np.full(vocab_size, np.inf)
        scores = {
            piece: float(self.scores[piece_id]) for piece, piece_id in self.ids.items()
        }
        unreachable_ids = []
        for piece, piece_id in self.ids.items():
            if halves := _find_last_merge(piece, scores):
                self._halves[:, piece_id] = [self.ids[half] for half in halves]
                self._formed_at[piece_id] = scores[piece]
            elif len(piece) > 1:
                unreachable_ids.append(piece_id)
        self.piece_of_suffix[np.isin(self.piece_of_suffix, unreachable_ids)] = -1
        if (self._formed_at[self._halves] < self._formed_at)[
            :, self._formed_at < np.inf
        ].any():
            raise ValueError(
                "a piece of this BPE model outranks a piece that it is merged from"
            )

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair is compatible: its concatenation encodes to the same two pieces.

        Merges are undone in reverse order. At no step may a merge of the two boundary symbols take
        priority over the merge that consumed either of them. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        active_rows = np.arange(len(left))
        left_parent_score = right_parent_score = np.full(len(left), -np.inf)
        while len(active_rows):
            merge_indices = self._merge_pairs.get_indexer(
                left * len(self.scores) + right
            )
            boundary_score = self._merge_scores[merge_indices]
            is_compatible[
                active_rows[
                    (boundary_score > left_parent_score)
                    & (boundary_score >= right_parent_score)
                ]
            ] = False
            left_score = self._formed_at[left]
            right_score = self._formed_at[right]
            undo_right = right_score <= left_score
            is_active = is_compatible[active_rows] & (
                np.minimum(left_score, right_score) < np.inf
            )
            left_parent_score = np.where(undo_right, left_parent_score, left_score)[
                is_active
            ]
            right_parent_score = np.where(undo_right, right_score, right_parent_score)[
                is_active
            ]
            left = np.where(undo_right, left, self._halves[1, left])[is_active]
            right = np.where(undo_right, self._halves[0, right], right)[is_active]
            active_rows = active_rows[is_active]
        return is_compatible


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a model file, defaulting to `DEFAULT_MODEL` in the TOKENIZER_DIR directory.

    The file is read on the driver, so executors do not need access to it.
    """
    serialized = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    model = ModelProto.FromString(serialized)
    piece_types = [piece.type for piece in model.pieces]
    if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if _PIECE_TYPE.USER_DEFINED in piece_types:
        raise ValueError("models with user-defined symbols are not supported")

    def get_piece_ids(piece_type: int) -> dict[str, int]:
        return {
            piece.piece: i
            for i, piece in enumerate(model.pieces)
            if piece.type == piece_type
        }

    unknown_id = piece_types.index(_PIECE_TYPE.UNKNOWN)
    scores = np.array([piece.score for piece in model.pieces])
    scores[unknown_id] = scores.min() - _UNKNOWN_PENALTY
    return Vocabulary(
        serialized_model=serialized,
        ids=get_piece_ids(_PIECE_TYPE.NORMAL),
        scores=scores,
        surfaces=pa.array(
            [_decode_piece(piece, model) for piece in model.pieces], pa.binary()
        ),
        byte_ids=np.array(
            [i for _, i in sorted(get_piece_ids(_PIECE_TYPE.BYTE).items())], np.int32
        ),
        unknown_id=unknown_id,
        adds_space=model.normalizer_spec.add_dummy_prefix,
        is_bpe=model.trainer_spec.model_type == TrainerSpec.BPE,
    )


def _find_last_merge(piece: str, scores: dict[str, float]) -> list[str] | None:
    """Return the two symbols of the final merge that forms `piece`, or None if no merge forms it."""
    symbols = list(piece)
    while len(symbols) > 2:
        pair_scores = [scores.get(a + b, -np.inf) for a, b in pairwise(symbols)]
        if max(pair_scores) == -np.inf:
            return None
        best_index = pair_scores.index(max(pair_scores))
        symbols[best_index : best_index + 2] = [
            symbols[best_index] + symbols[best_index + 1]
        ]
    return (
        symbols
        if len(symbols) == 2 and all(half in scores for half in symbols)
        else None
    )


def _decode_piece(piece: _PIECE_TYPE, model: ModelProto) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece.type == _PIECE_TYPE.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    if piece.type == _PIECE_TYPE.UNKNOWN:
        return model.trainer_spec.unk_surface.encode()
    return (
        b""
        if piece.type == _PIECE_TYPE.CONTROL
        else piece.piece.replace(_SPACE, " ").encode()
    )
