"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

A text is cut into pieces (words with their leading space, numbers, runs of
punctuation or white space), and each piece is merged on its own. Its symbols
start as single bytes. The leaves of a segment tree hold, for each symbol, the
rank of the merge with its right neighbour; every inner node holds the smaller
of its children, the left one in a tie. The root thus names the leftmost merge
of lowest rank. Applying it changes two pairs, whose leaves are updated along
one path each, until the root says that nothing can be merged.

Many pieces are merged at once: trees of one size form the rows of an array,
and each step takes the root of every row. Where there are few, as for a very
long run of letters, each has a tree in a plain list instead. Pieces that were met before are
taken from a bounded memory of encoded pieces.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from panelwatch.llm.texts import id_and_text, slices, table

#: How the vocabulary file's byte-level form cuts a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.json"
#: Encoded pieces remembered by a task; when full, the memory starts afresh.
REMEMBERED_PIECES = 500_000
#: Leaves of the trees that are merged at once.
LEAVES_AT_ONCE = 1 << 19
#: For fewer trees, the steps of an array cost more than those of single lists. The outcome is the same.
FEW_TREES = 24
NO_MERGE = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves; the others take the letters from
    U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """Encodes and decodes with a vocabulary file in the JSON form of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, vocab = byte_letters(), content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = np.empty(256, dtype=np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
        self.base = max(self.bytes_of) + 1
        pairs = np.array([vocab[a] * self.base + vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int64)
        self.rank_of = dict(zip(pairs.tolist(), range(len(merges))))
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.pieces = regex.compile(PIECES)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.memory: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of merging two symbols; a negative symbol marks the end of a piece."""
        pair = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.ranks[at], NO_MERGE)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge every row of an array of symbols, in place; -1 marks places without a symbol.

        The row length is a power of two, and the symbols of a row start at its left.
        """
        rows, width = symbols.shape
        place = np.arange(width)
        following = np.broadcast_to(place + 1, symbols.shape).copy()
        before = np.broadcast_to(place - 1, symbols.shape).copy()
        tree = np.full((rows, 2 * width), NO_MERGE)
        tree[:, width:-1] = self._rank(symbols[:, :-1], symbols[:, 1:])
        # A node's key is rank * width + place, so the smaller key is the lower rank, then the place further left.
        leaves = tree[:, width:]
        np.copyto(leaves, leaves * width + place, where=leaves != NO_MERGE)
        level = width
        while level > 1:
            half = level // 2
            np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, half:level])
            level = half
        root = min(1, 2 * width - 1)
        active = np.flatnonzero(tree[:, root] != NO_MERGE)
        while len(active):
            rank, at = np.divmod(tree[active, root], width)
            gone = following[active, at]
            after, left = following[active, gone], before[active, at]
            symbols[active, at] = self.merged[rank]
            symbols[active, gone] = -1
            following[active, at] = after
            linked = after < width
            before[active[linked], after[linked]] = at[linked]
            right = np.where(linked, symbols[active, np.minimum(after, width - 1)], -1)
            self._update(tree, width, active, gone, np.full(len(active), NO_MERGE))
            self._update(tree, width, active, at, self._rank(symbols[active, at], right))
            inner = left >= 0
            rows_left, left = active[inner], left[inner]
            self._update(tree, width, rows_left, left, self._rank(symbols[rows_left, left], symbols[rows_left, at[inner]]))
            active = active[tree[active, root] != NO_MERGE]
        return symbols

    @staticmethod
    def _update(tree: np.ndarray, width: int, rows: np.ndarray, place: np.ndarray, rank: np.ndarray) -> None:
        """Set one leaf of each row and refresh the nodes above it."""
        node = width + place
        tree[rows, node] = np.where(rank == NO_MERGE, NO_MERGE, np.minimum(rank, NO_MERGE // width - 1) * width + place)
        while width > 1:
            node >>= 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            width >>= 1

    def merge_one(self, symbols: list[int]) -> list[int]:
        """What :meth:`merge` leaves of a single piece."""
        n, base, rank_of = len(symbols), self.base, self.rank_of
        width = 1 << max(n - 1, 1).bit_length()
        none = len(rank_of) * width
        following, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # A node's key is rank * width + place, as above.
        ranks = [rank_of.get(a * base + b) for a, b in zip(symbols, symbols[1:])]
        tree = [none] * width + [none if r is None else r * width + i for i, r in enumerate(ranks)]
        tree += [none] * (2 * width - len(tree))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(place: int) -> None:
            after = following[place]
            rank = rank_of.get(symbols[place] * base + symbols[after]) if after < n else None
            node, key = width + place, none if rank is None else rank * width + place
            tree[node] = key
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                key = key if key < other else other
                if tree[node] == key:
                    break
                tree[node] = key

        while tree[1] < none:
            rank, at = divmod(tree[1], width)
            gone = following[at]
            following[at] = after = following[gone]
            if after < n:
                before[after] = at
            symbols[at], symbols[gone], following[gone] = int(self.merged[rank]), -1, n
            update(gone)
            update(at)
            if before[at] >= 0:
                update(before[at])
        return [symbol for symbol in symbols if symbol >= 0]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces and remember their ids, as little-endian 32-bit integers."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append((piece, raw))
        for width, group in by_width.items():
            if len(group) < FEW_TREES:
                for piece, raw in group:
                    ids = self.merge_one(self.byte_ids[np.frombuffer(raw, dtype=np.uint8)].tolist())
                    self.memory[piece] = np.array(ids, dtype="<u4").tobytes()
                continue
            step = max(1, LEAVES_AT_ONCE // width)
            for start in range(0, len(group), step):
                part = group[start : start + step]
                lengths = np.array([len(raw) for _, raw in part])
                filled = np.arange(width) < lengths[:, None]
                symbols = np.full(filled.shape, -1, dtype=np.int64)
                symbols[filled] = self.byte_ids[np.frombuffer(b"".join(raw for _, raw in part), dtype=np.uint8)]
                symbols = self.merge(symbols)
                left = symbols >= 0
                ids = symbols[left].astype("<u4").tobytes()
                ends = 4 * np.cumsum(left.sum(1))
                self.memory.update((piece, ids[a:b]) for (piece, _), a, b in zip(part, [0, *ends.tolist()], ends.tolist()))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; special tokens in a text get their own ids."""
        parts: list[list[tuple[list[str], bytes]]] = []
        for text in texts:
            own, at = [], 0
            for hit in self.specials.finditer(text) if self.specials else ():
                own.append((self.pieces.findall(text, at, hit.start()), self.special[hit[0]].to_bytes(4, "little")))
                at = hit.end()
            own.append((self.pieces.findall(text, at), b""))
            parts.append(own)
        if len(self.memory) > REMEMBERED_PIECES:
            self.memory.clear()
        new = {piece for own in parts for pieces, _ in own for piece in pieces}.difference(self.memory)
        self._learn(list(new))
        recall = self.memory.__getitem__
        return [b"".join([b"".join(map(recall, pieces)) + special for pieces, special in own]) for own in parts]

    def decode(self, ids: bytes) -> str:
        """The text of a sequence of ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode(errors="replace")


_LOADED: dict[str, Tokenizer] = {}


def _tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    if path not in _LOADED:
        _LOADED[path] = Tokenizer(path)
    return _LOADED[path]


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _id_arrays(encoded: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)])
    ids = np.frombuffer(b"".join(encoded), dtype="<u4").astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode every whole text: ``doc_id`` and ``ids``, an array of token ids, empty for null or empty texts."""
    path = vocabulary_path(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, _, encoded in _encoded(batches, path):
            yield pa.RecordBatch.from_arrays([doc_ids, _id_arrays(encoded)], ["doc_id", "ids"])

    return id_and_text(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[pa.Array, Tokenizer, list[bytes]]]:
    tokenizer = _tokenizer(path)
    for batch in batches:
        texts = batch["text"].to_pylist()
        for a, b in slices(texts):
            yield batch["doc_id"][a:b], tokenizer, tokenizer.encode(texts[a:b])


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Turn arrays of ``ids`` back into ``text``; null arrays give an empty text."""
    path = vocabulary_path(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for batch in batches:
            texts = [tokenizer.decode(np.array(ids or [], dtype="<u4").tobytes()) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip(docs: DataFrame, path: str | None = None, with_ids: bool = False) -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (over the ids as
    little-endian 32-bit integers) and ``decoded_sha256`` (over the decoded
    text in UTF-8), one row per input row, and on request the ``ids``
    themselves. Null texts count as empty.
    """
    path = vocabulary_path(path)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, tokenizer, encoded in _encoded(batches, path):
            columns = {
                "doc_id": doc_ids,
                "n_tokens": pa.array([len(e) // 4 for e in encoded], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(e).hexdigest() for e in encoded], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(tokenizer.decode(e).encode()).hexdigest() for e in encoded], pa.string()),
            }
            if with_ids:
                columns["ids"] = _id_arrays(encoded)
            yield pa.RecordBatch.from_pydict(columns)

    return id_and_text(docs).mapInArrow(digest, schema)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return round_trip(table(spark, data_dir, "documents"))
