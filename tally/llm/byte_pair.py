"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

A piece of text starts as single bytes; again and again, the neighbours whose
joined bytes have the lowest rank become one token, the leftmost first.  A
segment tree over the byte positions holds the rank of each position's token
joined with the next one.  Its root names the leftmost lowest rank, and a merge
changes at most three positions, so a piece of n bytes takes O(n log n) steps
even when it is one very long run without a space.

Pieces repeat a lot, so each task remembers the ids of recent ones.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.byte_blocks import small_batches

#: The split pattern that is published with the rank files: contractions, words, numbers, other signs, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Ids of so many pieces are kept between batches.
REMEMBERED_PIECES = 1_000_000
#: Bytes above which a piece is merged by itself instead of together with others.
LONG_PIECE = 128
TREES_AT_ONCE = 4096

_NEVER = 1 << 62
_PLACE = (1 << 32) - 1


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    rank_of = ranks.get
    ends = list(range(1, size + 1))  # where the token at each live position ends
    before = list(range(-1, size))
    leaves = 1 << (size - 1).bit_length()
    # A node is rank << 32 | position, so the smaller node has the lower rank or, at equal ranks, stands further left.
    tree = [_NEVER] * (2 * leaves)
    for place in range(size - 1):
        rank = rank_of(piece[place : place + 2])
        if rank is not None:
            tree[leaves + place] = rank << 32 | place
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    while tree[1] != _NEVER:
        place = tree[1] & _PLACE
        gone = ends[place]
        end = ends[place] = ends[gone]
        before[end] = place
        rank = rank_of(piece[place : ends[end]]) if end < size else None
        changed = [(gone, _NEVER), (place, _NEVER if rank is None else rank << 32 | place)]
        left = before[place]
        if left >= 0:
            rank = rank_of(piece[left:end])
            changed.append((left, _NEVER if rank is None else rank << 32 | left))
        for leaf, value in changed:
            node = leaves + leaf
            while tree[node] != value:
                tree[node] = value
                other = tree[node ^ 1]
                value = value if value < other else other
                node >>= 1
                if not node:
                    break
    ids, place = [], 0
    while place < size:
        ids.append(ranks[piece[place : ends[place]]])
        place = ends[place]
    return ids


class PairRanks:
    """The rank of any two tokens joined, looked up for many pairs at once; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        table = np.array(sorted(pairs) or [(-1, 0)], np.int64)
        self._pairs, self._ranks = np.ascontiguousarray(table[:, 0]), np.ascontiguousarray(table[:, 1])
        self.of_byte = np.array([ranks[bytes([code])] for code in range(256)], np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where((self._pairs[at] == pair) & (right >= 0), self._ranks[at], _NEVER >> 32)


def merge_pieces(pieces: list[bytes], rank_of: PairRanks) -> list[np.ndarray]:
    """Token ids of many short pieces; each has its own tree, and all trees take a merge at a time together."""
    sizes = np.array([len(piece) for piece in pieces])
    leaves = 1 << int(sizes.max() - 1).bit_length()
    place = np.arange(leaves)
    used = place < sizes[:, None]
    tokens = np.full((len(pieces), leaves + 1), -1, np.int64)  # the last column stands for "no token"
    tokens[:, :-1][used] = rank_of.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.where(place + 1 < sizes[:, None], place + 1, leaves)
    before = np.full((len(pieces), leaves + 1), leaves)
    before[:, 1:leaves] = place[:-1]
    tree = np.full((len(pieces), 2 * leaves), _NEVER, np.int64)
    tree[:, leaves:] = np.where(used, rank_of(tokens[:, :-1], tokens[:, 1:]) << 32 | place, _NEVER)
    for node in range(leaves - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
    row = np.arange(len(pieces))
    while True:
        row = row[tree[row, 1] < _NEVER]
        if not len(row):
            return [line[line >= 0] for line in tokens[:, :-1]]
        best = tree[row, 1]
        at = best & _PLACE
        gone = after[row, at]
        end, left = after[row, gone], before[row, at]
        tokens[row, at], tokens[row, gone] = best >> 32, -1
        after[row, at], before[row, end] = end, at
        tree[row, leaves + gone] = _NEVER
        tree[row, leaves + at] = rank_of(best >> 32, tokens[row, end]) << 32 | at
        inner = left < leaves
        tree[row[inner], leaves + left[inner]] = rank_of(tokens[row[inner], left[inner]], best[inner] >> 32) << 32 | left[inner]
        rows = np.concatenate([row, row, row[inner]])
        node = np.concatenate([gone, at, left[inner]]) + leaves
        while node[0] > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])


class BytePairCodec:
    """Encodes texts to ids, written as decimal text with one space between, and decodes them to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self._ranks, self._rank_of = ranks, PairRanks(ranks)
        self._tokens = {str(rank): token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._ids: dict[str, str] = {}

    def encode(self, texts: list[str]) -> list[str]:
        split = [self._split(text) for text in texts]
        new = set().union(*split).difference(self._ids)
        if len(self._ids) + len(new) > REMEMBERED_PIECES:
            self._ids = {}
            new = set().union(*split)
        by_size: dict[int, list[str]] = {}
        for piece in new:
            data = piece.encode("utf-8", "replace")
            if data in self._ranks:
                self._ids[piece] = str(self._ranks[data])
            elif len(data) > LONG_PIECE:
                self._ids[piece] = " ".join(map(str, merge_piece(data, self._ranks)))
            else:
                by_size.setdefault((len(data) - 1).bit_length(), []).append(piece)
        for pieces in by_size.values():
            for start in range(0, len(pieces), TREES_AT_ONCE):
                part = pieces[start : start + TREES_AT_ONCE]
                merged = merge_pieces([piece.encode("utf-8", "replace") for piece in part], self._rank_of)
                self._ids.update((piece, " ".join(map(str, ids.tolist()))) for piece, ids in zip(part, merged, strict=True))
        return [" ".join(map(self._ids.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: str) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids.split()))


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", digests: bool = False) -> DataFrame:
    """``id_col``, ``n_tokens``, ``ids`` (array) and ``decoded`` (the bytes that the ids stand for) of every row.

    A NULL or empty text has no ids.  Special tokens in a text are ordinary text.  With ``digests``, ``ids`` and
    ``decoded`` are replaced in the task by ``ids_sha256`` (of the decimal ids, joined by one space) and
    ``decoded_sha256``, which spares their transfer.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # as large as the vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(shared.value)
        for batch in small_batches(batches, "text"):
            counts, encoded, decoded = [], [], []
            for ids in codec.encode([text or "" for text in batch.column("text").to_pylist()]):
                data = codec.decode(ids)
                counts.append(ids.count(" ") + 1 if ids else 0)
                if digests:
                    encoded.append(hashlib.sha256(ids.encode()).hexdigest())
                    decoded.append(hashlib.sha256(data).hexdigest())
                else:
                    encoded.append(list(map(int, ids.split())))
                    decoded.append(data)
            columns = [batch.column("id"), pa.array(counts, pa.int64())]
            columns += [pa.array(encoded, pa.string() if digests else pa.list_(pa.int32())), pa.array(decoded, pa.string() if digests else pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", *names])

    names = ["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"]
    kinds = ["string", "string"] if digests else ["array<int>", "binary"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fields = ", ".join(f"{name} {kind}" for name, kind in zip(names, kinds, strict=True))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, {fields}").withColumnRenamed("id", id_col)


def run_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them.

    The rank file is looked for in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks, digests=True)
