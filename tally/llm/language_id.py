"""Identify the language of whole texts with multinomial naive Bayes over hashed character n-grams.

Training counts the hashed n-grams of labelled texts per language with Spark;
the counts become one matrix of log probabilities, ``BUCKETS`` rows by one
column per language, which is small whatever the corpus and is sent to every
task.  Scoring a text adds up the rows of its n-grams.

Letters are compared in lower case and everything else counts as a gap between
words, so digits, markup and punctuation don't speak for any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.byte_blocks import row_blocks, small_batches

BUCKETS = 1 << 15
GRAM_SIZES = (1, 2, 3)
#: Labelled texts per language that training reads, about; more hardly change the matrix.
TRAINING_TEXTS = 5_000
UNKNOWN = "und"

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_SHIFT = np.uint32(32 - BUCKETS.bit_length() + 1)


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of every n-gram bucket (rows) in every language (columns), and each language's log prior."""

    languages: list[str]
    log_probability: np.ndarray
    log_prior: np.ndarray


@cache
def _letters() -> np.ndarray:
    """The lower-case letter of every code point, 0 where there is none."""
    out = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            out[code] = ord(chr(code).lower()[0])
    return out


def _grams(texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of rows: first and last row, the row of each n-gram within the block, and its bucket."""
    bounds = np.append(0, np.cumsum([len(text) + 1 for text in texts]))
    for first, end in row_blocks(bounds):
        codes = np.frombuffer("\n".join([*texts[first:end], ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        keep = (letter > 0) | np.append(True, letter[:-1] > 0)  # one gap between words
        owner = np.repeat(np.arange(end - first), np.diff(bounds[first : end + 1]))[keep]
        letter = letter[keep]
        rows, buckets = [], []
        hashed = np.zeros(len(letter), np.uint32)
        for size in range(1, max(GRAM_SIZES) + 1):
            if size > len(letter):
                break
            hashed = hashed[: len(letter) - size + 1] * _FACTORS[0] + letter[size - 1 :] + np.uint32(1)
            if size in GRAM_SIZES:
                whole = owner[size - 1 :] == owner[: len(hashed)]
                if size == 1:
                    whole &= letter > 0
                mixed = (hashed ^ (hashed >> np.uint32(15))) * _FACTORS[1] + np.uint32(size)
                rows.append(owner[: len(hashed)][whole])
                buckets.append(((mixed ^ (mixed >> np.uint32(13))) * _FACTORS[2] >> _SHIFT)[whole])
        yield first, end, np.concatenate(rows), np.concatenate(buckets).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts per language of each batch."""
    for batch in batches:
        languages = batch.column("language").dictionary_encode()
        code = np.asarray(languages.indices).astype(np.int64)
        total = np.zeros(len(languages.dictionary) * BUCKETS, np.int64)
        for first, end, row, bucket in _grams(batch.column("text").to_pylist()):
            total += np.bincount(code[first:end][row] * BUCKETS + bucket, minlength=len(total))
        seen = np.flatnonzero(total)
        names = languages.dictionary.take(pa.array(seen // BUCKETS))
        yield pa.RecordBatch.from_arrays([names, pa.array(seen % BUCKETS), pa.array(total[seen])], ["language", "bucket", "n"])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit on about ``texts_per_language`` whole texts of each language, drawn by a hash of the text; NULLs are left out."""
    known = labelled.select(F.col(lang_col).alias("language"), F.col(text_col).alias("text")).dropna()
    share = {r["language"]: texts_per_language / r["count"] for r in known.groupBy("language").count().collect()}
    if not share:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    draw = (F.shiftrightunsigned(F.xxhash64("text"), 11) * F.lit(2.0**-53)).alias("draw")
    limit = F.create_map(*[F.lit(x) for item in share.items() for x in item])[F.col("language")]
    counts = known.where(draw < limit).mapInArrow(_count, "language string, bucket long, n long")
    table = counts.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table["language"].to_pylist()))
    column = np.array([languages.index(x) for x in table["language"].to_pylist()], np.int64)
    seen = np.full((BUCKETS, len(languages)), 0.5)
    seen[np.asarray(table["bucket"]), column] += np.asarray(table["n"])
    return LanguageModel(languages, np.log(seen / seen.sum(axis=0)).astype(np.float32), np.zeros(len(languages)))


def _score(model: LanguageModel, keep_text: bool):
    carried = 0 if keep_text else 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0):
            texts = [text or "" for text in batch.column(0).to_pylist()]
            total = np.zeros((len(texts), max(1, len(model.languages))))
            letters = np.zeros(len(texts), np.int64)
            for first, end, row, bucket in _grams(texts):
                letters[first:end] = np.bincount(row, minlength=end - first)
                for k in range(len(model.languages)):
                    total[first:end, k] = np.bincount(row, model.log_probability[bucket, k], end - first) + model.log_prior[k]
            best = total.argmax(axis=1)
            likeness = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            known = (letters > 0) & bool(model.languages)
            names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
            columns = [*batch.columns[carried:], pa.array(names), pa.array(np.where(known, likeness, 0.0))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[carried:], "lang_pred", "score"])

    return score


def identify(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: dict[str, Column] | None = None, keep_text: bool = False
) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1, how sure) for every row, after the columns in ``keep``.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text if the model has no language.
    ``keep`` names the columns to carry along, none of which the prediction reads.  With ``keep_text`` the text comes
    before them under its own name, so it is sent to the scoring process only once.
    """
    kept = docs.select(F.col(text_col).alias(text_col if keep_text else "text to score"), *(column.alias(name) for name, column in (keep or {}).items()))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema[0 if keep_text else 1 :])
    return kept.mapInArrow(_score(model, keep_text), f"{fields}lang_pred string, score double")


def held_out(id_column: Column | str) -> Column:
    """Whether a document is kept from training: a quarter of all ids, by checksum."""
    return F.crc32(F.coalesce(F.col(id_column) if isinstance(id_column, str) else id_column, F.lit(0)).cast("string")) % 4 == 2


def run_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(docs.where(~held_out("doc_id")))
    found = identify(docs, model, keep={"doc_id": F.col("doc_id"), "held_out": held_out("doc_id")})
    return found.select("doc_id", "held_out", "lang_pred", "score")
