"""Cut passages that already stand in an earlier document, word by word.

A word goes when some run of ``width`` words that covers it also starts in a
document with a smaller id; the first document keeps the passage.  Runs are
judged on the input, not on what is left.

* Every document is a reference: it is cut into blocks of half a window that
  don't overlap, and a shared window always holds one of its blocks whole.
* Every document probes these blocks with a rolling window of their length.  A
  block found in a second place is a hit wherever its words stand.
* Hits are extended to both sides: the windows around a hit are compared as a
  whole.  Equal windows hold equal hits, so they meet at their first one, and the
  smallest id among them is the window's owner.  Windows owned by an earlier
  document join to maximal repeats, which are cut.

Documents are dealt to chunks of a few megabytes, and texts are shuffled once, by
chunk.  Between the steps a chunk sends only hashes, each once however many of
its documents share it, packed by the bucket in which equal hashes meet; so a
passage that a third of all documents share is one entry per chunk.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.byte_blocks import RollingHash, flat_bytes

WIDTH = 50
#: Text in a chunk: at least and, where a corpus would otherwise have over ``MANY_CHUNKS``, at most so many bytes.
CHUNK_BYTES = (2 << 20, 32 << 20)
MANY_CHUNKS = 8192
_SLICE = 1 << 19
_LOW = np.uint64((1 << 32) - 1)


@dataclass
class Words:
    """The words of a chunk's texts: a code for each, the texts' boundaries among them, and each text's id."""

    codes: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray
    known: np.ndarray

    def of_text(self, values: np.ndarray) -> np.ndarray:
        """A value per text, repeated for each of its words."""
        return np.repeat(values, np.diff(self.bounds))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of ``width`` words from each word on, and whether they stay in one text that has an id."""
        hashes = np.zeros(len(self.codes), np.uint64)
        if len(self.codes) >= width:
            hashes[: len(self.codes) - width + 1] = RollingHash(self.codes).windows(width)
        return hashes, (np.arange(len(self.codes)) + width <= self.of_text(self.bounds[1:])) & self.of_text(self.known)


def read_words(texts: pa.Table) -> Words:
    """Split texts at white space: blank, tab, line feed, vertical tab, form feed and carriage return."""
    data, bounds = flat_bytes(texts["text"].combine_chunks())
    inside = (data != 32) & ((data < 9) | (data > 13))
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:], after[:-1] = inside, inside
    before[bounds], after[bounds] = False, False  # a text's end is the end of its last word
    first, last = np.flatnonzero(inside & ~before[:-1]), np.flatnonzero(inside & ~after[1:]) + 1
    codes = np.zeros(len(first), np.uint64)
    word = 0
    while word < len(first):  # in slices that fit the cache; a longer word is a slice of its own
        at = first[word]
        end = max(word + 1, int(np.searchsorted(last, at + _SLICE, side="right")))
        codes[word:end] = RollingHash(data[at : last[end - 1]]).spans(first[word:end] - at, last[word:end] - at)
        word = end
    ids = texts["id"].combine_chunks()
    return Words(codes, np.searchsorted(first, bounds), ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False))


def _groups(*sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each group of equal keys begins, and how many it has."""
    changed = np.zeros(len(sorted_keys[0]), bool)
    changed[:1] = True
    for key in sorted_keys:
        changed[1:] |= key[1:] != key[:-1]
    lead = np.flatnonzero(changed)
    return lead, np.diff(np.append(lead, len(changed)))


def _bucket_of(grams: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets follow the upper half of a hash, so sorted hashes come by bucket."""
    return ((grams >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _packed(key: str, keys: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """One row for each run of equal keys, with the run's values as bytes."""
    cuts, _ = _groups(keys)
    ends = np.append(cuts, len(keys))
    out = {key: pa.array(keys[cuts].astype(np.int64))}
    for name, values in columns.items():
        offsets = pa.py_buffer((ends * values.itemsize).astype(np.int32))
        out[name] = pa.Array.from_buffers(pa.binary(), len(cuts), [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])
    return out


def _unpacked(packed: pa.Table, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column and the number of them in each row."""
    data, bounds = flat_bytes(packed[name].combine_chunks())
    return np.frombuffer(data.tobytes(), kind), np.diff(bounds) // np.dtype(kind).itemsize


_GRAMS = "bucket long, grams binary, chunk long"
_HITS = "chunk long, grams binary, bucket long"
_WINDOWS = "bucket long, windows binary, owners binary, several binary, chunk long"
_OWNERS = "chunk long, windows binary, owners binary"


def _gram_values(grams: np.ndarray) -> np.ndarray:
    """The part of a hash that is sent: with its bucket it tells blocks apart; the last two bits are free for flags."""
    return (grams & _LOW).astype(np.uint32) & np.uint32(0xFFFFFFFC)


def _probe(width: int, buckets: int):
    """Every different run of a block's length in a chunk, flagged 1 if it is a reference block, and 2 if it stands in several places."""
    block = (width + 1) // 2

    def probe(key: tuple, texts: pa.Table) -> pa.Table:
        words = read_words(texts)
        grams, whole = words.windows(block)
        is_block = (np.arange(len(grams)) - words.of_text(words.bounds[:-1])) % block == 0
        found = np.sort((grams & ~np.uint64(3) | is_block.astype(np.uint64))[whole])
        lead, count = _groups(found >> np.uint64(2))
        found = found[lead + count - 1]  # a reference block sorts last among its equals
        flags = (found & np.uint64(1)).astype(np.uint32) | (count > 1).astype(np.uint32) << np.uint32(1)
        out = _packed("bucket", _bucket_of(found, buckets), grams=_gram_values(found) | flags)
        return pa.table({**out, "chunk": pa.array(np.full(len(out["bucket"]), key[0].as_py()))})

    return probe


def _find_hits(key: tuple, sent: pa.Table) -> pa.Table:
    """Tell every chunk which of its runs are reference blocks that stand in a second place."""
    grams, sizes = _unpacked(sent, "grams", np.uint32)
    order = np.argsort(grams, kind="stable")
    found = grams[order]
    lead, count = _groups(found >> np.uint32(2))
    flags = np.bitwise_or.reduceat(found & np.uint32(3), lead) if len(lead) else found
    hit = ((flags & 1) > 0) & ((count > 1) | (flags > 1))
    kept = np.sort(order[np.repeat(hit, count)])
    out = _packed("chunk", np.repeat(sent["chunk"].to_numpy(), sizes)[kept], grams=grams[kept] & np.uint32(0xFFFFFFFC))
    return pa.table({**out, "bucket": pa.array(np.full(len(out["chunk"]), key[0].as_py()))})


def _extend(width: int, buckets: int):
    """The different windows around a chunk's hits, each with the smallest id that holds it, by the bucket of their first hit."""
    block = (width + 1) // 2

    def extend(key: tuple, texts: pa.Table, hits: pa.Table) -> pa.Table:
        words = read_words(texts)
        grams, whole = words.windows(block)
        values, sizes = _unpacked(hits, "grams", np.uint32)
        known = np.repeat(hits["bucket"].to_numpy().astype(np.uint64), sizes) << np.uint64(32) | values
        home = _bucket_of(grams, buckets)
        at = np.flatnonzero(whole & np.isin(home << np.uint64(32) | _gram_values(grams), known))
        windows, inside = words.windows(width)
        start = np.flatnonzero(inside)
        following = np.searchsorted(at, start)
        first = np.append(at, len(grams) + width)[following]
        near = first <= start + width - block
        start, home = start[near], home[first[near]]
        found, owner = windows[start], words.of_text(words.ids)[start]
        order = np.lexsort((owner, found, home))
        found, owner, home = found[order], owner[order], home[order]
        lead, count = _groups(home, found)
        several = owner[lead] != owner[lead + count - 1]
        out = _packed("bucket", home[lead], windows=found[lead], owners=owner[lead], several=several)
        return pa.table({**out, "chunk": pa.array(np.full(len(out["bucket"]), key[0].as_py()))})

    return extend


def _find_owners(key: tuple, sent: pa.Table) -> pa.Table:
    """Tell every chunk the smallest id that holds each of its windows, where that can cut a word."""
    windows, sizes = _unpacked(sent, "windows", np.uint64)
    owners, _ = _unpacked(sent, "owners", np.int64)
    several, _ = _unpacked(sent, "several", np.bool_)
    order = np.lexsort((owners, windows))
    lead, count = _groups(windows[order])
    smallest = np.zeros(len(owners), np.int64)
    smallest[order] = np.repeat(owners[order][lead], count)
    told = np.flatnonzero(several | (smallest < owners))
    chunks = np.repeat(sent["chunk"].to_numpy(), sizes)[told]
    return pa.table(_packed("chunk", chunks, windows=windows[told], owners=smallest[told]))


def _cut(width: int):
    def spans_of(repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Neighbouring and overlapping windows joined to maximal repeats: first word and end."""
        lead = np.flatnonzero(np.append(True, np.diff(repeated) > width))
        return repeated[lead], repeated[np.append(lead[1:], len(repeated)) - 1] + width

    def cut(key: tuple, texts: pa.Table, told: pa.Table) -> pa.Table:
        words = read_words(texts)
        windows, inside = words.windows(width)
        known, _ = _unpacked(told, "windows", np.uint64)
        order = np.argsort(known)
        known, owners = known[order], _unpacked(told, "owners", np.int64)[0][order]
        at = np.searchsorted(known, windows)
        found = np.flatnonzero(inside & (np.append(known, 0)[at] == windows) & (at < len(known)))
        found = found[owners[at[found]] < words.of_text(words.ids)[found]]
        ends = np.searchsorted(found, words.bounds)
        kept, removed, spans = [], [], []
        for row, text in enumerate(texts["text"].to_pylist()):
            parts = text.split()  # at the same bytes as read_words
            mine, cuts, size = [], [], len(parts)
            if ends[row] < ends[row + 1]:
                first, end = (edge - words.bounds[row] for edge in spans_of(found[ends[row] : ends[row + 1]]))
                cuts = [{"first": a, "words": b - a} for a, b in zip(first.tolist(), end.tolist(), strict=True)]
                for a, b in zip([0, *end.tolist()], [*first.tolist(), size], strict=True):
                    mine += parts[a:b]
            kept.append(b" ".join(mine if cuts else parts))
            removed.append((size, sum(span["words"] for span in cuts)))
            spans.append(cuts)
        n_words, n_removed = np.array(removed, np.int64).reshape(-1, 2).T
        spans = pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64())])))
        return pa.table({"id": texts["id"], "kept": pa.array(kept, pa.binary()).cast(pa.string()), "n_words": n_words, "n_removed": n_removed, "spans": spans})

    return cut


def cut_earlier_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """One row per document: ``id_col``, ``kept`` (the words left, joined by one blank), ``n_words``, ``n_removed`` and ``spans``.

    ``spans`` are the maximal repeats that were cut, as structs of ``first`` (word, from 0) and ``words``.  Ids are whole
    numbers.  A NULL text has no words, and texts shorter than ``width`` words are kept whole.  A row without an id is kept
    whole and not compared.  Rows that share an id don't cut each other.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = total // min(max(total // MANY_CHUNKS, CHUNK_BYTES[0]), CHUNK_BYTES[1]) + 1
    texts = texts.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)))
    by_chunk = texts.groupBy("chunk")
    hits = by_chunk.applyInArrow(_probe(width, chunks), _GRAMS).groupBy("bucket").applyInArrow(_find_hits, _HITS)
    windows = by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(_extend(width, chunks), _WINDOWS)
    owners = windows.groupBy("bucket").applyInArrow(_find_owners, _OWNERS)
    schema = "id long, kept string, n_words long, n_removed long, spans array<struct<first: long, words: long>>"
    return by_chunk.cogroup(owners.groupBy("chunk")).applyInArrow(_cut(width), schema).withColumnRenamed("id", id_col)


def run_earlier_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words cut from every document because a window of 50 words over them stands in an earlier one, and the digest of the rest."""
    cut = cut_earlier_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
