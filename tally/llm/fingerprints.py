"""Document fingerprints by order MinHash, whose likeness follows the edit distance of the texts.

A plain MinHash sees a text as a bag, so moved paragraphs don't change it.
Here a text is its k-mers of neighbouring tokens, numbered by occurrence so that
repeats count.  Each coordinate keeps the ``PAIR`` k-mers with the smallest
hashes among those that fall to it, and hashes them in the order in which they
stand in the text: an edit changes a coordinate if it removes one of them or
swaps them.

Everything is an array expression on the row itself.  A k-mer is one 64-bit
number, its hash above and its place in the text below, so sorting numbers sorts
k-mers and the place is never lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Neighbouring tokens in a k-mer.
TOKENS = 3
COORDINATES = 64
PAIR = 2
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters.
_WITHOUT_SPACES = r"\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
#: Tokens are runs without white space, cut where they are long.  In scripts that write no spaces every character is a
#: token, so an inserted one doesn't shift the cuts after it.
TOKEN_PATTERN = rf"[^\s{_WITHOUT_SPACES}]{{1,12}}|\S"

_PLACE_BITS = 24  # the first 16 million tokens keep their exact order; those after them share the last place
_COORDINATE_SHIFT = 63 - (COORDINATES - 1).bit_length()
_VALUE_BITS = 25


def _keyed(hashed: Column, place: Column) -> Column:
    """A non-negative number that sorts by hash and carries the place."""
    return F.shiftleft(F.shiftrightunsigned(hashed, _PLACE_BITS + 1), _PLACE_BITS).bitwiseOR(F.least(place, F.lit((1 << _PLACE_BITS) - 1)))


def _place(kmer: Column) -> Column:
    return kmer.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))


def _kmers(tokens: Column) -> Column:
    """Keyed hashes of every run of ``TOKENS`` tokens; the last ones are shorter."""
    return F.transform(tokens, lambda token, i: _keyed(F.xxhash64(token, *(F.get(tokens, i + k) for k in range(1, TOKENS))), i.cast("bigint")))


def _differs(kmers: Column, i: Column, shift: int) -> Column:
    """Whether the sorted k-mer at ``i`` has other bits above ``shift`` than the one before it."""
    return (i == 0) | (F.shiftright(F.get(kmers, i).bitwiseXOR(F.get(kmers, i - 1)), shift) != 0)


def _numbered(kmers: Column, firsts: Column, others: Column) -> Column:
    """Hash sorted k-mers once more, with their occurrence number.

    ``firsts`` and ``others`` are the places in ``kmers`` of first and of later occurrences.  Of the ``i`` k-mers before
    the ``j``-th later one, ``i - j`` are firsts, and the last of those opens its run.
    """

    def numbered(i: Column, occurrence: Column) -> Column:
        return _keyed(F.xxhash64(F.shiftright(F.get(kmers, i), _PLACE_BITS), occurrence), _place(F.get(kmers, i)))

    later = F.transform(others, lambda i, j: numbered(i, i - F.get(firsts, i - j - 1)))
    return F.concat(F.transform(firsts, lambda i: numbered(i, F.lit(0))), later)


def _coordinate_value(ranked: Column, i: Column) -> Column:
    """The coordinate whose smallest k-mer is at ``i``, with the hash of its ``PAIR`` smallest in text order."""
    one, two = F.get(ranked, i), F.get(ranked, i + 1)
    paired = F.shiftright(one.bitwiseXOR(two), _COORDINATE_SHIFT) == 0
    in_order = F.when(_place(one) < _place(two), _hash_pair(one, two)).otherwise(_hash_pair(two, one))
    value = F.shiftrightunsigned(F.when(paired, in_order).otherwise(_hash_pair(one, F.lit(None).cast("bigint"))), 64 - _VALUE_BITS)
    return F.shiftleft(F.shiftright(one, _COORDINATE_SHIFT), _VALUE_BITS).bitwiseOR(value)


def _hash_pair(one: Column, two: Column) -> Column:
    return F.xxhash64(F.shiftright(one, _PLACE_BITS), F.shiftright(two, _PLACE_BITS))


def with_fingerprint(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add ``name``, an array with one number for each of up to ``COORDINATES`` coordinates that the text fills.

    Equal texts have equal fingerprints.  A text without tokens, or NULL, has an empty one.
    """
    steps = tokens, kmers, firsts, others, ranked = [f"{name}__{step}" for step in ("tokens", "kmers", "firsts", "others", "ranked")]

    def places(of: str, keep: Callable[[Column], Column] | None) -> Column:
        every = F.sequence(F.lit(0), F.size(of) - 1)
        return F.when(F.size(of) > 0, F.filter(every, keep) if keep else every).otherwise(F.expr("cast(array() as array<int>)"))

    # One column per step: an array that a lambda looks up must not be computed again for each element.
    out = docs.withColumn(tokens, F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(TOKEN_PATTERN), F.lit(0)))
    out = out.withColumn(kmers, F.sort_array(_kmers(F.col(tokens))))
    out = out.withColumn(firsts, places(kmers, lambda i: _differs(F.col(kmers), i, _PLACE_BITS)))
    out = out.withColumn(others, F.array_except(places(kmers, None), firsts))
    out = out.withColumn(ranked, F.sort_array(_numbered(F.col(kmers), F.col(firsts), F.col(others))))
    heads = places(ranked, lambda i: _differs(F.col(ranked), i, _COORDINATE_SHIFT))
    return out.withColumn(name, F.transform(heads, lambda i: _coordinate_value(F.col(ranked), i))).drop(*steps)


def likeness(one: Column | str, two: Column | str) -> Column:
    """The share of equal coordinates among those that either fingerprint fills; 1 for two empty ones."""
    one, two = (F.col(x) if isinstance(x, str) else x for x in (one, two))
    filled = F.array_union(*(F.transform(x, lambda value: F.shiftright(value, _VALUE_BITS)) for x in (one, two)))
    return F.when(F.size(filled) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(one, two)) / F.size(filled))


def as_text(fingerprint: Column | str) -> Column:
    """A fingerprint as hexadecimal digits, eight for each filled coordinate."""
    return F.array_join(F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 8, "0")), "")
