"""Byte-level BPE encoding and decoding of whole documents.

The last token of a text's encoding is enough to recover the rest: cut it off and
what remains is again encoded by its own last token.  So the encoder finds the
last token of every prefix of a block's distinct words, place by place for all words
at once.  Long words are put into a trie instead, which is walked depth first, so a
prefix that many of them share is encoded once.  The words' ids are then looked up
document by document.

A token t may end a prefix if the part before t is encoded with last token s and
the merges leave the two side by side, which holds exactly if merging the bytes of
s and t yields s, t again.  That is found from how the two tokens are put together,
and remembered for each pair.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The pattern that splits a text into words before merging, as byte-level vocabularies of this kind define it.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same for Python's faster ``re``, right for texts without the characters below.
_PLAIN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?[^\s\w]+|\s+(?!\S)|\s+"""

_BLOCK_CHARS = 500_000
_REMEMBERED_WORDS = 300_000
_REMEMBERED_PAIRS = 1_000_000
_PAIR_SLOTS = 1 << 20
_SHORT_BYTES = 48
_NEVER = 1 << 40


def _byte_of_character() -> dict[str, int]:
    """The vocabulary file's alphabet: visible Latin-1 characters stand for themselves, the other bytes for 256 and up."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordEncoder:
    """Encodes words by the merges of one vocabulary file, and decodes ids."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        alphabet = _byte_of_character()
        as_bytes = lambda token: bytes(alphabet[c] for c in token)
        ids = spec["model"]["vocab"]
        self.id_of = {as_bytes(token): i for token, i in ids.items()}
        self.bytes_of = {i: token for token, i in self.id_of.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.packed = {i: i.to_bytes(4, "little") for i in self.bytes_of}
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.reach: dict[bytes, int] = {}  # length of the longest token by its last three bytes
        for token in self.id_of:
            self.reach[token[-3:]] = max(len(token), self.reach.get(token[-3:], 2))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of |= {i: s.encode() for s, i in self.special.items()}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.parts = {token: (*pair, rank) for pair, (rank, token) in reversed(self.merges.items())}
        self.edges: tuple[dict, dict] = ({}, {})
        self.split_any, self.split_plain = regex.compile(WORD_PATTERN).findall, re.compile(_PLAIN_PATTERN).findall
        numbers = (c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("No", "Nl"))
        self.not_plain = frozenset("_\x1c\x1d\x1e\x1f").union(numbers)
        self.fits: dict[tuple[int, int], bool] = {}
        self.recent = np.full(_PAIR_SLOTS, -1, np.int64)  # the pair last looked up in each slot, times two, plus whether it fits
        self.words: dict[str, bytes] = {}
        texts = [self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 1)]
        self.text_bytes, self.text_sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self._plant()

    def _plant(self) -> None:
        """The vocabulary as a trie: ``step`` leads from a branch and a byte to a node, ``ends`` has the nodes' tokens (-1: none)."""
        branches: dict[bytes, int] = {b"": 0}
        nodes: dict[bytes, int] = {b"": 0}
        for token in self.id_of:
            for end in range(len(token), 0, -1):
                if end < len(token):
                    branches.setdefault(token[:end], len(branches))
                if token[:end] in nodes:
                    break
                nodes[token[:end]] = len(nodes)
        self.step = np.zeros((len(branches), 256), np.int32)
        self.branch, self.ends = np.full(len(nodes), -1, np.int32), np.full(len(nodes), -1, np.int32)
        for text, node in nodes.items():
            self.branch[node], self.ends[node] = branches.get(text, -1), self.id_of.get(text, -1)
            if text:
                self.step[branches[text[:-1]], text[-1]] = node
        self.whole = np.full(max(self.bytes_of) + 1, -1, np.int8)  # whether a token's own bytes merge to it (-1: not yet known)
        merges = sorted((a << 32 | b, rank) for (a, b), (rank, _) in self.merges.items())
        self.merge_pairs, self.merge_ranks = np.array([*merges, (1 << 62, _NEVER)], np.int64).T.copy()
        self.borders = [self._border(side) for side in (0, 1)]

    def _border(self, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pieces of :meth:`_edge` of all tokens on end and the ranks at which they grow, and where each token's start."""
        pieces, ranks, starts = [], [], np.zeros(len(self.whole), np.int64)
        for token in self.id_of.values():
            starts[token], own, grows = len(pieces), [], _NEVER
            while True:
                own.append((token, grows))
                if token not in self.parts:
                    break
                *pair, grows = self.parts[token]
                token = pair[side]
            for piece, rank in reversed(own):
                pieces.append(piece)
                ranks.append(rank)
        return np.array(pieces, np.int64), np.array(ranks, np.int64), starts

    def merged(self, data: bytes) -> list[int]:
        """Plain merging, lowest rank first and leftmost among equals; for short byte strings."""
        ids = [self.id_of[data[k : k + 1]] for k in range(len(data))]
        while len(ids) > 1:
            best = min(((self.merges[p][0], k) for k, p in enumerate(zip(ids, ids[1:])) if p in self.merges), default=None)
            if best is None:
                break
            k = best[1]
            ids[k : k + 2] = [self.merges[ids[k], ids[k + 1]][1]]
        return ids

    def may_follow(self, before: int, token: int) -> bool:
        """Whether ``token`` stands after ``before`` (-1: at the start) in the encoding of the two together."""
        pair = (before, token)
        known = self.fits.get(pair)
        if known is None:
            if len(self.fits) >= _REMEMBERED_PAIRS:
                self.fits.clear()
            if before < 0:
                known = self.merged(self.bytes_of[token]) == [token]
            else:
                known = self.may_follow(-1, token) and self._stay_apart(before, token)
            self.fits[pair] = known
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge reaches across the border of two tokens while both are built up from their bytes.

        Each side of the border shows a growing piece: the last one of ``left`` and the
        first one of ``right``.  The two would merge if their rank comes up before either
        piece grows; among equal ranks the leftmost merge goes first.
        """
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_grows), (y, y_grows) = a[i], b[j]
            merge = self.merges.get((x, y))
            if merge and merge[0] < x_grows and merge[0] <= y_grows:
                return False
            if x == left and y == right:
                return True
            if x_grows <= y_grows:
                i += 1
            else:
                j += 1

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces at one side of a token (0: first, 1: last) from byte to token, each with the rank at which it grows."""
        known = self.edges[side].get(token)
        if known is None:
            known, piece, grows = [], token, float("inf")
            while True:
                known.append((piece, grows))
                if piece not in self.parts:
                    break
                *pair, grows = self.parts[piece]
                piece = pair[side]
            known.reverse()
            self.edges[side][token] = known
        return known

    def _fitting(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """:meth:`may_follow` for many pairs at once."""
        pairs = (before + 1) << 32 | tokens
        slots = (pairs * 0x9E3779B97F4A7C1 >> 20) & (_PAIR_SLOTS - 1)
        found = self.recent[slots]
        new = np.nonzero(found >> 1 != pairs)[0]
        if len(new):
            left, right = before[new], tokens[new]
            for token in np.unique(right[self.whole[right] < 0]).tolist():
                self.whole[token] = self.may_follow(-1, token)
            fit = self.whole[right] > 0
            inner = np.nonzero(fit & (left >= 0))[0]
            fit[inner] = self._all_apart(left[inner], right[inner])
            found[new] = pairs[new] << 1 | fit
            self.recent[slots[new]] = found[new]
        return (found & 1).astype(bool)

    def _all_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:meth:`_stay_apart` for many pairs at once."""
        (first, first_grows, first_at), (final, final_grows, final_at) = self.borders
        apart = np.zeros(len(left), bool)
        at, i, j = np.arange(len(left)), final_at[left], first_at[right]
        while len(at):
            x, x_grows, y, y_grows = final[i], final_grows[i], first[j], first_grows[j]
            pair = x << 32 | y
            place = np.searchsorted(self.merge_pairs, pair)
            rank = np.where(self.merge_pairs[place] == pair, self.merge_ranks[place], _NEVER)
            merge = (rank < x_grows) & (rank <= y_grows)
            done = (x_grows == _NEVER) & (y_grows == _NEVER)
            apart[at[done & ~merge]] = True
            on = ~(done | merge)
            grows = (x_grows <= y_grows)[on]
            at, i, j = at[on], i[on] + grows, j[on] + ~grows
        return apart

    def learn(self, words: Iterable[str]) -> None:
        """Encodes distinct words."""
        short, long, data = [], [], []
        for word in words:
            encoded = word.encode("utf-8", "replace")
            if len(encoded) <= _SHORT_BYTES:
                short.append(word)
                data.append(encoded)
            else:
                long.append(word)
        if short:
            self._learn_short(short, data)
        if long:
            self._learn_long(long)

    def _learn_short(self, words: list[str], data: list[bytes]) -> None:
        """Encodes words side by side: from each place on, the tokens that start there are tried as last ones of longer prefixes.

        Only one token fits as the last one of a prefix, so a prefix that has its own is done.
        """
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        width = int(sizes.max())
        # Place by place, so that what one step reads lies together; a byte past a word's end leads nowhere.
        texts = np.zeros((width, len(data)), np.uint8)
        row = np.repeat(np.arange(len(data)), sizes)
        texts[np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes), row] = np.frombuffer(b"".join(data), np.uint8)
        last = np.full((width + 1, len(data)), -1, np.int64)
        for start in range(width):
            at = np.nonzero(sizes > start)[0]
            branch = np.zeros(len(at), np.int32)
            for end in range(start + 1, width + 1):
                node = self.step[branch, texts[end - 1, at]]
                token = self.ends[node]
                open_ = np.nonzero((token >= 0) & (last[end, at] < 0))[0]
                if len(open_):
                    rows, tried = at[open_], token[open_].astype(np.int64)
                    fit = self._fitting(last[start, rows], tried)
                    last[end, rows[fit]] = tried[fit]
                branch = self.branch[node]
                on = np.nonzero((node > 0) & (branch >= 0) & (sizes[at] > end))[0]
                if not len(on):
                    break
                at, branch = at[on], branch[on]
        if (last[sizes, np.arange(len(data))] < 0).any():
            raise ValueError("the vocabulary lacks a token for a single byte")
        used = np.zeros((len(data), width + 1), bool)
        at, end = np.arange(len(data)), sizes
        while len(at):
            used[at, end] = True
            end = end - self.text_sizes[last[end, at]]
            at, end = at[end > 0], end[end > 0]
        ids = last.T[used].astype("<u4").tobytes()
        ends = (4 * np.cumsum(used.sum(axis=1))).tolist()
        self.words.update((w, ids[a:b]) for w, a, b in zip(words, [0, *ends], ends))

    def _learn_long(self, words: list[str]) -> None:
        """Encodes words in one depth-first walk over their trie.

        In sorted order every word continues the path of the one before it from
        where the two part, so the path's last tokens are all the state there is.
        """
        find, reach, fits, packed = self.id_of.get, self.reach.get, self.fits, self.packed
        last: list[int] = [-1]
        before = b""
        for word in sorted(words):
            data = word.encode("utf-8", "replace")
            shared = 0
            for x, y in zip(before, data):
                if x != y:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(data) + 1):
                for start in range(max(0, end - reach(data[max(0, end - 3) : end], 2)), end):
                    token = find(data[start:end])
                    if token is not None:
                        fit = fits.get((last[start], token))
                        if fit or fit is None and self.may_follow(last[start], token):
                            last.append(token)
                            break
                else:
                    raise ValueError("the vocabulary lacks a token for a single byte")
            ids, end = [], len(data)
            while end:
                token = last[end]
                ids.append(packed[token])
                end -= len(self.bytes_of[token])
            ids.reverse()
            self.words[word] = b"".join(ids)
            before = data

    def split(self, text: str) -> list[str]:
        plain = not any(c in text for c in "_\x1c\x1d\x1e\x1f") if text.isascii() else self.not_plain.isdisjoint(text)
        return self.split_plain(text) if plain else self.split_any(text)

    def _pieces(self, text: str) -> list[tuple[list[str], str | None]]:
        """The words up to each special token with that token, and those after the last one with None."""
        found, at = [], 0
        for m in self.special_pattern.finditer(text):
            found.append((self.split(text[at : m.start()]), m.group()))
            at = m.end()
        found.append((self.split(text[at:] if at else text), None))
        return found

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a NULL text has none."""
        block, chars = [], 0
        for text in texts:
            block.append(text or "")
            chars += len(block[-1])
            if chars >= _BLOCK_CHARS:
                yield from self._encode_block(block)
                block, chars = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, texts: list[str]) -> Iterator[bytes]:
        pieces = [self._pieces(t) for t in texts]
        if len(self.words) > _REMEMBERED_WORDS:
            self.words.clear()
        new: set[str] = set()
        for parts in pieces:
            for words, _ in parts:
                new.update(words)
        self.learn(new.difference(self.words))
        ids_of = self.words.__getitem__
        for parts in pieces:
            yield b"".join(
                b"".join(map(ids_of, words)) + (b"" if special is None else self.special[special].to_bytes(4, "little"))
                for words, special in parts
            )

    def decode(self, ids: bytes | None) -> str:
        """The text of the ids; bytes that do not make a character become U+FFFD."""
        tokens = np.frombuffer(ids or b"", dtype="<u4")
        sizes = self.text_sizes[tokens]
        ends = np.cumsum(sizes)
        if not len(ends):
            return ""
        at = np.arange(ends[-1]) + np.repeat(self.text_starts[tokens] - ends + sizes, sizes)
        return self.text_bytes[at].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> WordEncoder:
    return WordEncoder(vocabulary)


class Tokenizer:
    """Encoding and decoding columns for the vocabulary file at ``path``.

    The file is read once here and sent to the executors, which need not have it;
    its size does not depend on the data.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as f:
            self._vocabulary = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a text, packed as little-endian unsigned 32-bit integers."""
        vocabulary = self._vocabulary

        @F.pandas_udf("binary")
        def bpe_encode(texts: pd.Series) -> pd.Series:
            return pd.Series(list(_encoder(vocabulary.value).encode(texts)), dtype=object)

        return bpe_encode(text)

    def decode(self, ids: Column) -> Column:
        """The text that packed token ids stand for."""
        vocabulary = self._vocabulary

        @F.pandas_udf("string")
        def bpe_decode(packed: pd.Series) -> pd.Series:
            return pd.Series([_encoder(vocabulary.value).decode(x) for x in packed], dtype=object)

        return bpe_decode(ids)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``token_ids`` (packed, 4 bytes each), ``n_tokens`` and ``decoded``, the text they stand for.

    Special tokens written out in a text become their ids.  NULL and empty texts
    have no tokens and decode to an empty text.
    """
    tokenizer = Tokenizer(docs.sparkSession, vocabulary or default_vocabulary())
    encoded = docs.select(F.col(id_col), tokenizer.encode(F.col(text_col)).alias("token_ids"))
    return encoded.select(
        id_col, "token_ids", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), tokenizer.decode(F.col("token_ids")).alias("decoded")
    )
