"""Token ids of whole texts, fast enough for a large corpus.

The tokenizer ``word_bpe_49k.json`` drops white space and never merges
across the borders of letters, digits and punctuation, so a text's ids are
those of its pieces in order. Each worker tokenizes a piece once and then
looks it up in a table of fixed size.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from aerolens.llm import text as T

SLOTS, WIDTH = 1 << 20, 10
#: Written out in a text, these are ids of their own and may hold borders.
SPECIAL = ("<|startoftext|>", "<|endoftext|>")

_SPACE, _LETTER, _DIGIT, _SIGN, _JOINED = range(5)
_KIND = np.full(256, _JOINED, np.uint8)
_KIND[33:127] = _SIGN
_KIND[48:58] = _DIGIT
_KIND[65:91] = _KIND[97:123] = _LETTER
_KIND[39] = _JOINED
_KIND[T.SPACE] = _SPACE


def piece_borders(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pieces. Characters whose class is not plain
    from their bytes stay with their neighbours, as does the apostrophe."""
    kind = _KIND[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = _LETTER
    cut = np.ones(len(data) + 1, bool)
    before, after = kind[:-1], kind[1:]
    cut[1:-1] = (before != after) & (before != _JOINED) & (after != _JOINED) | (before == _DIGIT) & (after == _DIGIT)
    cut[1:-1] |= (before == _SPACE) | (after == _SPACE)
    cut[offsets] = True
    solid = kind != _SPACE
    return np.flatnonzero(cut[:-1] & solid), np.flatnonzero(cut[1:] & solid) + 1


def _cells(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each item when row i holds ``size[i]`` items."""
    row = np.repeat(np.arange(len(size)), size)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)


class PieceTokenizer:
    """Ids must fit 16 bits, as those of this vocabulary do."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.key = np.zeros(SLOTS, np.uint64)
        self.size = np.zeros(SLOTS, np.uint8)
        self.ids = np.zeros((SLOTS, WIDTH), np.uint16)

    def _tokenize(self, pieces: list[bytes]) -> list[list[int]]:
        out: list[list[int]] = [[]] * len(pieces)
        whole = []
        for i, piece in enumerate(pieces):
            if piece.isascii() and piece.isalpha():
                out[i] = [token.id for token in self.model.tokenize(piece.decode())]
            else:
                whole.append(i)
        encoded = self.tokenizer.encode_batch_fast([pieces[i].decode() for i in whole], add_special_tokens=False)
        for i, encoding in zip(whole, encoded):
            out[i] = encoding.ids
        return out

    def _block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a run of texts, and each text's first index."""
        start, end = piece_borders(data, offsets)
        low = T.LOWER[data]
        key = T.span_hash(T.prefix_hash(low), start, end)
        slot = (key & np.uint64(SLOTS - 1)).astype(np.int64)
        known = self.key[slot] == key
        new, known = np.flatnonzero(~known), np.flatnonzero(known)
        unique, first, place = np.unique(key[new], return_index=True, return_inverse=True)
        raw, at = low.tobytes(), new[first]
        fresh = self._tokenize([raw[s:e] for s, e in zip(start[at].tolist(), end[at].tolist())])
        size = np.array([len(t) for t in fresh], np.int64)
        table = np.zeros((len(fresh), max(WIDTH, int(size.max(initial=0)))), np.uint16)
        table[_cells(size)] = [t for tokens in fresh for t in tokens]

        length = np.empty(len(key), np.int64)
        length[known], length[new] = self.size[slot[known]], size[place]
        total = np.append(0, np.cumsum(length))
        ids = np.empty(total[-1], np.uint16)
        for pieces, source, row in ((known, self.ids, slot[known]), (new, table, place)):
            owner, column = _cells(length[pieces])
            ids[total[pieces][owner] + column] = source[row[owner], column]

        short = np.flatnonzero(size <= WIDTH)
        to = (unique[short] & np.uint64(SLOTS - 1)).astype(np.int64)
        # Of pieces that share a slot, the last one written must win in all three.
        to, last = np.unique(to[::-1], return_index=True)
        short = short[::-1][last]
        self.key[to], self.size[to], self.ids[to] = unique[short], size[short], table[short, :WIDTH]
        return ids, total[np.searchsorted(start, offsets)]

    def texts(self, column: pa.Array):
        """Yields the ids of each text in order, as integer arrays."""
        special = np.zeros(len(column), bool)
        for word in SPECIAL:
            special |= pc.fill_null(pc.match_substring(column, word), False).to_numpy(zero_copy_only=False)
        for at, data, offsets in T.blocks(column, 1 << 19):
            ids, bounds = self._block(data, offsets)
            for i in range(len(offsets) - 1):
                if special[at + i]:
                    yield np.array(self.tokenizer.encode(column[at + i].as_py(), add_special_tokens=False).ids, np.uint16)
                else:
                    yield ids[bounds[i] : bounds[i + 1]]


@lru_cache(maxsize=1)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer, with its table, for all tasks of a worker."""
    return PieceTokenizer(path)
