"""Cut passages that occur more than once in a corpus, to the byte.

A byte goes when some string of ``width`` bytes that covers it also starts
anywhere else, in the same document or another.  The strings are judged on the
input, so every copy of a passage is cut.

How the corpus is spread over the cluster:

* Each window of ``width`` bytes is assigned to its anchor, the 48-byte string
  in it with the smallest hash.  Equal windows have equal anchors, so only
  windows of the same anchor can be equal.  Neighbouring windows share an
  anchor; they form a run, and the bytes under a run are its context.
* Counting contexts settles most runs without their bytes: a context seen twice
  is repeated as a whole, and an anchor with one context seen once is unique.
* What is left are anchors with several different contexts, such as the two ends
  of a shared passage.  One copy of each such context goes to the anchor's
  block, where its suffixes are sorted (see ``suffix_blocks``).
* A passage in very many documents has other text around it in each, so the
  anchors at its ends have more contexts than fit one block.  The contexts of
  such a crowded anchor are divided into parts of ``PART`` neighbouring windows.
  The bytes that all windows of a part cover are its new anchor, and the parts
  of an anchor are sorted like other contexts.  Only where such an anchor is
  crowded again, windows are dealt one by one.

Copies are merged before they are shuffled, so a passage that a third of all
documents share sends one context from each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.byte_blocks import RollingHash, flat_bytes, row_blocks, small_batches
from tally.llm.near_copies import possibly_among
from tally.llm.suffix_blocks import SuffixBlock
from tally.session import checkpoint_dir

WIDTH = 200
GRAM = 48
BLOCK_TEXT = 1 << 21
#: An anchor with more different contexts than this is crowded.
CROWD = 5_000
PART = 16
BLOCK_COLUMNS = ["anchor", "id", "digest", "first", "windows", "context_bytes"]

_PLACE_BITS = np.uint64(20)
_LONGEST_PIECE = 1 << 19


def _pieces(bounds: np.ndarray, width: int) -> Iterator[tuple[int, int, int, int]]:
    """Blocks of whole rows, and very long rows in pieces that overlap by ``width - 1`` bytes."""
    for row, end in row_blocks(bounds):
        first, last = int(bounds[row]), int(bounds[end])
        while last - first > _LONGEST_PIECE:
            yield row, end, first, first + _LONGEST_PIECE
            first += _LONGEST_PIECE - width + 1
        yield row, end, first, last


def window_runs(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: row, first window, windows, repeats in place, anchor, context."""
    gram = min(GRAM, width)
    reach = width - gram + 1
    found = []
    for row, end, first, last in _pieces(bounds, width):
        if last - first < width:
            continue
        rolling = RollingHash(data[first:last])
        grams = rolling.windows(gram)
        place = np.arange(len(grams), dtype=np.uint64)
        smallest = _sliding_min((grams >> _PLACE_BITS << _PLACE_BITS) | place, reach)
        starts = np.maximum(bounds[row:end], first) - first
        stops = np.minimum(bounds[row + 1 : end + 1], last) - first - width + 1  # the first window that leaves its row
        cuts = np.flatnonzero(smallest[1:] != smallest[:-1]) + 1
        cuts = np.unique(np.concatenate([cuts, starts, np.maximum(stops, starts)]))
        cuts = np.append(cuts[cuts < len(smallest)], len(smallest))
        at, size = cuts[:-1], np.diff(cuts)
        owner = np.searchsorted(starts, at, side="right") - 1
        inside = at < stops[owner]
        at, size, owner = at[inside], size[inside], owner[inside]
        anchor = grams[(smallest[at] & np.uint64((1 << 20) - 1)).astype(np.int64)]
        context = rolling.spans(at, at + size + width - 1)
        same = (anchor[1:] == anchor[:-1]) & (context[1:] == context[:-1]) & (at[1:] == at[:-1] + size[:-1]) & (owner[1:] == owner[:-1])
        lead = np.flatnonzero(np.append(True, ~same)) if len(at) else np.zeros(0, np.int64)
        repeats = np.diff(np.append(lead, len(at)))
        found.append((owner[lead] + row, at[lead] + first - bounds[owner[lead] + row], size[lead], repeats, anchor[lead], context[lead]))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    return tuple(np.concatenate(part).view(np.int64) for part in zip(*found, strict=True))


def _sliding_min(values: np.ndarray, reach: int) -> np.ndarray:
    """The minimum of every ``reach`` neighbours, from running minima of fixed chunks in both directions."""
    padded = np.full(-(-len(values) // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    chunks = padded.reshape(-1, reach)
    ahead = np.minimum.accumulate(chunks, axis=1).ravel()
    back = np.minimum.accumulate(chunks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - reach + 1], ahead[reach - 1 : len(values)])


def _find_runs(width: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, *runs = window_runs(*flat_bytes(batch.column("text")), width)
            keys = [batch.column(name).take(pa.array(row)) for name in ("id", "digest")]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, runs)], ["id", "digest", "first", "windows", "repeats", "anchor", "context"])

    return find


def _divide(width: int):
    """Contexts of crowded anchors in parts of ``PART`` windows.  The anchor of a part is what all its windows cover."""
    gram = min(GRAM, width)

    def parts_of(context: np.ndarray, anchor: int) -> tuple[np.ndarray, ...]:
        rolling = RollingHash(context)
        windows = len(context) - width + 1
        place = int(np.argmax(rolling.windows(gram).view(np.int64) == anchor))
        # Parts are counted from the anchor, so equal windows are in equal parts whatever their contexts are.
        part = (place - np.arange(windows)) // PART
        first = np.flatnonzero(np.append(True, np.diff(part) != 0))
        end = np.append(first[1:], windows)
        core = place - part[first] * PART
        return first, end - first, rolling.spans(core, core + width - PART + 1), rolling.spans(first, end + width - 1)

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "context_bytes"):
            data, bounds = flat_bytes(batch.column("context_bytes"))
            anchors = np.asarray(batch.column("anchor"))
            found = [parts_of(data[a:b], key) for a, b, key in zip(bounds[:-1], bounds[1:], anchors, strict=True)]
            starts, sizes, cores, contexts = (np.concatenate(part).view(np.int64) for part in zip(*found, strict=True))
            row = np.repeat(np.arange(batch.num_rows), [len(part[0]) for part in found])
            keys = [batch.column(name).take(pa.array(row)) for name in ("id", "digest")]
            at = bounds[row] + starts
            held = pa.array([data[a:b].tobytes() for a, b in zip(at, at + sizes + width - 1, strict=True)], pa.binary())
            columns = [np.asarray(batch.column("first"))[row] + starts, sizes, np.ones(len(row), np.int64), cores, contexts]
            names = ["id", "digest", "first", "windows", "repeats", "anchor", "context", "context_bytes"]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns), held], names)

    return divide


def _sort_blocks(width: int):
    """Suffix-sort contexts that arrive ordered by anchor, in blocks of about ``BLOCK_TEXT`` bytes of whole anchors."""

    def judge(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = {name: pa.concat_arrays([batch.column(name) for batch in held]) for name in ("id", "digest", "first", "windows")}
        data, bounds = flat_bytes(pa.concat_arrays([batch.column("context_bytes").cast(pa.large_binary()) for batch in held]))
        windows = np.asarray(table["windows"])
        offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        repeated = np.sort(SuffixBlock(data, width).repeated(np.repeat(bounds[:-1], windows) + offset))
        row = np.searchsorted(bounds, repeated, side="right") - 1
        lead = np.flatnonzero(np.append(True, (np.diff(repeated) != 1) | (np.diff(row) != 0))) if len(row) else row
        first = np.asarray(table["first"])[row[lead]] + repeated[lead] - bounds[row[lead]]
        keys = [table[name].take(pa.array(row[lead])) for name in ("id", "digest")]
        return pa.RecordBatch.from_arrays([*keys, pa.array(first), pa.array(np.diff(np.append(lead, len(row))))], ["id", "digest", "first", "windows"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = np.asarray(batch.column("anchor"))
            if size >= BLOCK_TEXT:
                new = np.flatnonzero(anchors != held[-1].column("anchor")[-1].as_py())
                if len(new):
                    yield judge([*held, batch.slice(0, new[0])])
                    batch, held, size = batch.slice(new[0]), [], 0
            held.append(batch)
            size += batch.column("context_bytes").nbytes
        if held:
            yield judge(held)

    return sort


def _settle(runs: DataFrame, *carried: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The runs whose anchor stands in several places, the ranges of those that are repeated as a whole, and one run of
    each different context where an anchor has several."""
    # Most anchors stand in one place only; they are dropped while a run is still a few numbers.
    shared = runs.groupBy("anchor").agg(
        F.sum("repeats").alias("places"), (F.min("context") != F.max("context")).alias("mixed")
    ).where("places > 1")
    runs = runs.join(shared.select("anchor", "mixed", (F.col("places") > CROWD).alias("common")), "anchor").checkpoint()
    one = [F.first(c).alias(c) for c in ("id", "digest", "first", "windows", "mixed", *carried)]
    contexts = runs.groupBy("anchor", "context").agg(F.sum("repeats").alias("copies"), *one)
    whole = runs.join(contexts.where("copies > 1").select("anchor", "context"), ["anchor", "context"]).select(
        "id", "digest", "first", (F.col("windows") * F.col("repeats")).alias("windows")
    )
    return runs, whole, contexts.where("mixed")


def _crowded(runs: DataFrame) -> DataFrame:
    """Each ``anchor`` that has more than ``CROWD`` different contexts."""
    different = runs.where("common and mixed").select("anchor", "context").distinct()
    return different.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor")


def _divided(contexts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Ranges that are repeated as a whole among the contexts of crowded anchors, and smaller contexts left to sort."""
    id_type = contexts.schema["id"].dataType.simpleString()
    parts, whole, rivals = _settle(
        contexts.mapInArrow(
            _divide(width),
            f"id {id_type}, digest smallint, first long, windows long, repeats long, anchor long, context long, context_bytes binary",
        ),
        "context_bytes",
    )
    crowded = _crowded(parts)
    # What is still crowded differs within a few bytes of the passage's end: there, a window is a key of its own.
    place = F.explode(F.sequence(F.lit(0), F.col("windows").cast("int") - 1)).alias("place")
    windows = rivals.join(crowded, "anchor", "left_semi").select("id", "digest", "first", "context_bytes", place)
    key = F.xxhash64(F.substring("context_bytes", F.col("place") + 1, F.lit(width)))
    one = F.lit(1).cast("long")
    single = windows.select(
        "id", "digest", (F.col("first") + F.col("place")).alias("first"), one.alias("windows"), one.alias("repeats"),
        key.alias("anchor"), key.alias("context"),
    )
    return whole.unionByName(_settle(single)[1]), rivals.join(crowded, "anchor", "left_anti").select(*BLOCK_COLUMNS)


def repeated_ranges(texts: DataFrame, width: int = WIDTH) -> DataFrame:
    """Where repeated windows start: ``id``, ``digest``, ``first`` and ``windows`` (so many neighbouring starts).

    ``texts`` has ``id``, ``digest`` (a short hash, to tell texts apart that share an id) and ``text`` as bytes.
    """
    checkpoint_dir(texts.sparkSession)
    id_type = texts.schema["id"].dataType.simpleString()
    runs, whole, rivals = _settle(
        texts.mapInArrow(
            _find_runs(width), f"id {id_type}, digest smallint, first long, windows long, repeats long, anchor long, context long"
        )
    )

    def with_bytes(rivals: DataFrame, texts: DataFrame) -> DataFrame:
        # Texts are dealt by id alone, as they are once more when they are cut; so they are shuffled only once.
        same_text = F.col("r.digest") - F.col("t.digest") == 0
        placed = rivals.alias("r").join(texts.alias("t"), (F.col("r.id") == F.col("t.id")) & same_text)
        cut = F.expr(f"substring(t.text, cast(r.first + 1 as int), cast(r.windows + {width - 1} as int))")
        return placed.select("r.anchor", "r.id", "r.digest", "r.first", "r.windows", cut.alias("context_bytes"))

    crowded = _crowded(runs).checkpoint()
    blocks = with_bytes(rivals.join(crowded, "anchor", "left_anti"), texts)
    if not crowded.isEmpty():
        # These contexts are read before the others, so only the texts that hold them are shuffled for it.
        many = rivals.join(crowded, "anchor", "left_semi").checkpoint()
        repeated, smaller = _divided(with_bytes(many, possibly_among(texts, many, "id")), width)
        whole, blocks = whole.unionByName(repeated), blocks.unionByName(smaller)
    edges = (
        blocks.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_sort_blocks(width), f"id {id_type}, digest smallint, first long, windows long")
    )
    return whole.unionByName(edges)


def _cut(width: int, whole_characters: bool):
    def kept_bytes(data: np.ndarray, first: np.ndarray, windows: np.ndarray) -> tuple[bytes, int, int]:
        order = np.argsort(first, kind="stable")
        start, end = first[order], np.maximum.accumulate(first[order] + windows[order] + width - 1)
        lead = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
        start, end = start[lead], end[np.append(lead[1:], len(end)) - 1]
        if whole_characters:
            inner = (data & 0xC0) == 0x80
            for k in range(len(start)):
                while start[k] < len(data) and inner[start[k]]:
                    start[k] += 1
                while end[k] < len(data) and inner[end[k]]:
                    end[k] -= 1
        edges = np.zeros(len(data) + 1, np.int64)
        edges[start] += 1
        edges[end] -= 1
        keep = np.cumsum(edges[:-1]) == 0
        return data[keep].tobytes(), int(len(data) - keep.sum()), len(start)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flat_bytes(batch.column("text"))
            ranges = batch.column("ranges")
            at = np.asarray(ranges.offsets)
            digest, first, windows = (np.asarray(part) for part in ranges.values.flatten())
            own = np.asarray(batch.column("digest"))
            texts = batch.column("text").fill_null(b"").to_pylist()
            removed, spans = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
            for row in np.flatnonzero(np.diff(at)):
                part = slice(at[row], at[row + 1])
                mine = digest[part] == own[row]
                if mine.any():
                    texts[row], removed[row], spans[row] = kept_bytes(data[bounds[row] : bounds[row + 1]], first[part][mine], windows[part][mine])
            columns = [batch.column("id"), pa.array(texts, pa.binary()), pa.array(np.diff(bounds)), pa.array(removed), pa.array(spans)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "kept", "n_bytes", "n_removed", "n_spans"])

    return cut


def cut_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, whole_characters: bool = False
) -> DataFrame:
    """One row per document: ``id_col``, ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).

    With ``whole_characters`` a removed run gives back the parts of characters at its ends, so ``kept`` stays valid UTF-8.
    A NULL text counts as empty and texts shorter than ``width`` are kept whole.  A row without an id is kept whole
    and not compared.  Repeated rows are copies of each other, so what they hold goes from each of them.
    Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    # A shift is never NULL, unlike a remainder, so both joins read the texts without a filter of their own and share one shuffle.
    texts = docs.select(F.col(id_col).alias("id"), F.shiftright(F.xxhash64(text), 48).cast("smallint").alias("digest"), text.alias("text"))
    known = texts.where(F.col("id").isNotNull())
    ranges = repeated_ranges(known, width).groupBy("id").agg(F.collect_list(F.struct("digest", "first", "windows")).alias("ranges"))
    none = F.expr("cast(array() as array<struct<digest:smallint,first:bigint,windows:bigint>>)")
    marked = known.join(ranges, "id", "left").unionByName(texts.where(F.col("id").isNull()), allowMissingColumns=True)
    marked = marked.withColumn("ranges", F.coalesce("ranges", none))
    id_type = texts.schema["id"].dataType.simpleString()
    return marked.mapInArrow(
        _cut(width, whole_characters), f"id {id_type}, kept binary, n_bytes long, n_removed long, n_spans long"
    ).withColumnRenamed("id", id_col)


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and spans cut from every document because they repeat elsewhere, and the digest of what is left."""
    cut = cut_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
