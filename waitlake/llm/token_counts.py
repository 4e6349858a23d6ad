"""Count tokens under a unigram model, using a trie to share dynamic programming results across common prefixes.

Texts are split into pre-tokens at boundaries that no piece can span, which for typical vocabularies yields words with
their leading space. Each pre-token is segmented into its most probable pieces. The best segmentation of a prefix does
not depend on what follows it, so a task inserts the distinct pre-tokens of a block of texts into a trie, computes each
node's forward score once, level by level, and reads the counts from the terminal nodes. No shuffle is needed, and the
result is equivalent to running the Viterbi algorithm on each full text.
"""

import os
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlake.llm.blocks import (
    Words,
    to_byte_strings,
    concat_with_offsets,
    iter_text_blocks,
)
from waitlake.llm.documents import text_bytes

TRIE_BYTES = 1 << 20

_DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_FALLBACK_PENALTY = 10.0
_MAX_DEPTH = 32 << 10
_ROOT_SCORES = np.zeros((2, 1))


@dataclass(frozen=True)
class UnigramModel:
    """The natural log probability of each piece. Every single byte is a piece, so any text can be segmented."""

    log_probs: Mapping[bytes, float]

    @classmethod
    def of(cls, pieces: Mapping[str, float]) -> "UnigramModel":
        """Build a model from ``pieces`` with byte fallback; fallback bytes are less probable than any piece."""
        fallback = min(pieces.values(), default=0.0) - _FALLBACK_PENALTY
        single_bytes = {bytes([byte]): fallback for byte in range(256)}
        return cls(
            single_bytes
            | {piece.encode(): log_prob for piece, log_prob in pieces.items()}
        )

    @classmethod
    def from_sentencepiece(cls, path: str | None = None) -> "UnigramModel":
        """Load pieces from a SentencePiece model file, defaulting to the model in ``$TOKENIZER_DIR``.

        Unigram scores are used unchanged. BPE models store ranks instead, which are converted to probabilities using
        Zipf's law; the resulting token counts only approximate those produced by the BPE merges.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = [model.get_score(piece_id) for piece_id in ids]
        if all(score.is_integer() for score in scores):
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum()).tolist()
        return cls.of(
            {
                model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): score
                for piece_id, score in zip(ids, scores)
            }
        )


class PieceIndex:
    """A reversed trie of a model's pieces, used to find all pieces that end at a given byte.

    State 0 is the root. ``edges[i]`` packs a state and a byte into one integer and transitions to state ``i + 1``.
    ``joins`` flags the byte pairs that are adjacent in at least one piece.
    """

    def __init__(self, model: UnigramModel):
        suffixes = {
            piece[start:]
            for piece in model.log_probs
            for start in range(len(piece) + 1)
        }
        suffixes = sorted(suffixes, key=lambda suffix: (len(suffix), suffix[::-1]))
        state_by_suffix = dict(zip(suffixes, count()))
        self.edges = np.array(
            [state_by_suffix[suffix[1:]] << 8 | suffix[0] for suffix in suffixes[1:]]
        )
        self.log_probs = np.array(
            [model.log_probs.get(suffix, -np.inf) for suffix in suffixes]
        )
        self.longest = len(suffixes[-1])
        self.joins = np.zeros(1 << 16, bool)
        self.joins[
            [suffix[0] << 8 | suffix[1] for suffix in suffixes if len(suffix) > 1]
        ] = True

    def step(self, states: np.ndarray, preceding_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by one byte, returning 0 where no piece has the resulting suffix."""
        edge_keys = states << 8 | preceding_bytes
        next_states = np.searchsorted(self.edges, edge_keys, "right")
        return next_states * (self.edges[next_states - 1] == edge_keys)


class PreTokenTrie:
    """An array-backed trie of distinct pre-tokens. Node 0 is the root, and nodes are numbered in level order.

    Pre-tokens are inserted in sorted order, so each shares its predecessor's path up to the first differing byte and
    adds one node per byte from there. ``node_at`` maps each byte position to its node.
    """

    def __init__(self, pre_tokens: pa.Array):
        order = pc.sort_indices(pre_tokens).to_numpy()
        data, offsets = concat_with_offsets(to_byte_strings(pre_tokens.take(order)))
        self.bytes = np.frombuffer(data, np.uint8)
        lengths = np.diff(offsets)
        position = np.arange(len(data))
        token_start = np.repeat(offsets[:-1], lengths)
        depth = position - token_start
        previous_length = np.repeat(np.append(0, lengths)[:-1], lengths)
        differs = (depth >= previous_length) | (
            self.bytes != self.bytes[position - previous_length]
        )
        adds_node = (
            np.maximum.accumulate(np.where(differs, position, -1)) >= token_start
        )

        level_order = np.argsort(
            depth.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
        )
        self.node_at = np.empty(len(data), np.int64)
        self.terminals = np.empty(len(order), np.int64)
        self.node_at[level_order] = np.cumsum(adds_node[level_order])
        self.terminals[order] = self.node_at[offsets[1:] - 1]
        self.last_byte = level_order[adds_node[level_order]]
        self.level = depth[self.last_byte]

    def forward_scores(
        self, piece_index: PieceIndex, initial_scores: np.ndarray = _ROOT_SCORES
    ) -> np.ndarray:
        """Return one column per node with the log probability and token count of its prefix's best segmentation.

        For a single-path trie, ``initial_scores`` can supply precomputed leading columns.
        """
        nodes, ancestors, log_probs = self._last_pieces(piece_index)
        piece_offsets = np.searchsorted(nodes, np.arange(len(self.level) + 2))
        level_starts = 1 + np.flatnonzero(np.diff(self.level, prepend=-1, append=-1))
        # NumPy orders complex numbers by real part first, so ties in probability go to the path with fewer tokens.
        best_scores = np.zeros(len(self.level) + 1, complex)
        piece_scores = log_probs - 1j
        best_scores[: initial_scores.shape[1]] = (
            initial_scores[0] - 1j * initial_scores[1]
        )
        for start, end in pairwise(
            level_starts[initial_scores.shape[1] - 1 :].tolist()
        ):
            low = piece_offsets[start]
            high = piece_offsets[end]
            path_scores = best_scores[ancestors[low:high]] + piece_scores[low:high]
            best_scores[start:end] = np.maximum.reduceat(
                path_scores, piece_offsets[start:end] - low
            )
        return np.array([best_scores.real, -best_scores.imag])

    def _last_pieces(
        self, piece_index: PieceIndex
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end node, preceding node and score of each piece that can end a prefix, sorted by end node."""
        position, n_before = self.last_byte, self.level
        nodes = self.node_at[position]
        states = np.zeros_like(position)
        matches = []
        while len(nodes) or not matches:
            states = piece_index.step(states, self.bytes[position])
            match_indices = np.flatnonzero(np.isfinite(piece_index.log_probs[states]))
            ancestors = np.where(
                n_before[match_indices] > 0,
                self.node_at[position[match_indices] - 1],
                0,
            )
            matches.append(
                (
                    nodes[match_indices],
                    ancestors,
                    piece_index.log_probs[states[match_indices]],
                )
            )
            active = np.flatnonzero((states > 0) & (n_before > 0))
            nodes = nodes[active]
            states = states[active]
            position = position[active] - 1
            n_before = n_before[active] - 1
        nodes, ancestors, log_probs = map(np.concatenate, zip(*matches))
        order = np.argsort(nodes, kind="stable")
        return nodes[order], ancestors[order], log_probs[order]


def pre_tokenize(texts: pa.Array, piece_index: PieceIndex) -> Words:
    """Split texts between bytes that are not adjacent in any piece.

    Non-empty texts are prefixed with a space, so the first word is tokenized like the others.
    """
    data, text_offsets = concat_with_offsets(
        [text and b" " + text for text in to_byte_strings(texts)]
    )
    values = np.frombuffer(data, np.uint8)
    is_boundary = np.append(
        ~piece_index.joins.take(np.roll(values, 1).astype(np.uint16) << 8 | values),
        True,
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return Words.from_offsets(values, offsets, np.searchsorted(offsets, text_offsets))


def _score_in_chunks(
    pre_token: bytes, piece_index: PieceIndex, chunk_size: int
) -> np.ndarray:
    """Score a long pre-token ``chunk_size`` bytes at a time, keeping only the scores that a later piece can extend."""
    carried_scores = _ROOT_SCORES
    for start in range(0, len(pre_token), chunk_size):
        chunk = pre_token[start + 1 - carried_scores.shape[1] : start + chunk_size]
        carried_scores = PreTokenTrie(pa.array([chunk])).forward_scores(
            piece_index, carried_scores
        )[:, -piece_index.longest :]
    return carried_scores[:, -1]


def _terminal_scores(
    pre_tokens: pa.Array, piece_index: PieceIndex, trie_bytes: int
) -> np.ndarray:
    """Return the forward scores at the end of each distinct pre-token."""
    max_depth = min(trie_bytes, _MAX_DEPTH)
    scores = np.zeros((2, len(pre_tokens)))
    is_long = pc.binary_length(pre_tokens).to_numpy() > max_depth
    short_indices = np.flatnonzero(~is_long)
    for block in iter_text_blocks(
        [
            pa.record_batch(
                {"text": pre_tokens.take(short_indices), "place": short_indices}
            )
        ],
        trie_bytes,
    ):
        trie = PreTokenTrie(block["text"])
        scores[:, block["place"].to_numpy()] = trie.forward_scores(piece_index)[
            :, trie.terminals
        ]
    for i in np.flatnonzero(is_long):
        scores[:, i] = _score_in_chunks(pre_tokens[i].as_py(), piece_index, max_depth)
    return scores


def count_block_tokens(
    texts: pa.Array, piece_index: PieceIndex, trie_bytes: int = TRIE_BYTES
) -> pa.StructArray:
    """Return the pre-token count, token count and log probability of each text.

    Each trie holds about ``trie_bytes`` of pre-tokens.
    """
    words = pre_tokenize(texts, piece_index)
    log_prob, n_tokens = map(
        words.sum_per_text, _terminal_scores(words.distinct, piece_index, trie_bytes)
    )
    columns = [words.per_text, n_tokens.astype(np.int64), log_prob]
    return pa.StructArray.from_arrays(columns, ["n_pre_tokens", "n_tokens", "log_prob"])


def token_count(model: UnigramModel, trie_bytes: int = TRIE_BYTES) -> Column:
    """Return a struct of ``n_pre_tokens``, ``n_tokens`` and ``log_prob`` for the ``text`` column.

    All fields are zero for null or empty text.
    """
    piece_index = PieceIndex(model)

    @F.arrow_udf("n_pre_tokens long, n_tokens long, log_prob double")
    def count_batch(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                count_block_tokens(block["text"], piece_index, trie_bytes)
                for block in blocks
            ]
        )

    return count_batch(text_bytes())


def count_tokens(
    docs: DataFrame, model: UnigramModel, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the ``token_count`` fields for every row, including duplicates."""
    return docs.select("doc_id", token_count(model, trie_bytes).alias("counts")).select(
        "doc_id", "counts.*"
    )
