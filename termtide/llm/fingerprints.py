"""Order MinHash (Marçais et al., 2019) using native column expressions, without a shuffle.

Each k-mer of a text is tagged with its occurrence number, so that repeats count. The smallest few
under a random permutation are restored to text order and hashed as a tuple. Two texts agree on such
a hash only if they share those k-mers in the same order, which relates agreement to edit distance.

A fingerprint holds one hash per permutation. All permutations come from one sort: the tagged k-mers
are placed on a hash ring, and each permutation starts at a different point on the ring.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_sort,
    ceil,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from termtide.functions.arrays import bind_once
from termtide.llm.tasks import document_texts

# A symbol is a word, a 16-character chunk of a longer word, or one Japanese or Chinese character.
_CJK_RANGE = r"\u3040-\u9fff"
_SYMBOL_PATTERN = rf"[^\x00-\x20{_CJK_RANGE}]{{1,16}}|[{_CJK_RANGE}]"

# Pack a hash (high bits) and a text position (low bits) into a bigint, so sorts keep them together.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_HEX_DIGITS = 8


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch parameters: symbols per k-mer, k-mers per tuple, and tuples per fingerprint."""

    k: int = 3
    tuple_size: int = 2
    n_hashes: int = 128

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.n_hashes) < 1:
            raise ValueError("k, tuple_size and n_hashes must be positive")


DEFAULT_SKETCH = OrderMinHash()


def _places(values: Column) -> Column:
    return sequence(lit(0), F.size(values) - 1)


def _with_position(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(~_POSITION_MASK).bitwiseOR(place)


def _hash_kmers(symbols: Column, k: int) -> Column:
    """Hash each k-mer. A text with fewer than ``k`` symbols, even an empty one, is one k-mer."""
    starts = sequence(lit(0), greatest(F.size(symbols) - k, lit(0)))
    return transform(
        starts, lambda pos: xxhash64(*(get(symbols, pos + i) for i in range(k)))
    )


def _hash_with_occurrence(grouped: Column) -> Column:
    """Hash each k-mer with its occurrence number. Input must be sorted by k-mer, then position."""

    def kmer_hash(entry: Column) -> Column:
        return shiftright(entry, _POSITION_BITS)

    def number_occurrences(run_starts: Column) -> Column:
        def number_run(start: Column, i: Column) -> Column:
            stop = coalesce(get(run_starts, i + 1), F.size(grouped))
            return sequence(lit(1), stop - start)

        return flatten(transform(run_starts, number_run))

    run_starts = F.filter(
        _places(grouped),
        lambda i: ~kmer_hash(grouped[i]).eqNullSafe(kmer_hash(get(grouped, i - 1))),
    )
    return zip_with(
        grouped,
        bind_once(run_starts, number_occurrences),
        lambda entry, n: _with_position(
            xxhash64(kmer_hash(entry), n), entry.bitwiseAND(_POSITION_MASK)
        ),
    )


def _tuple_hashes(kmers: Column, ring: Column, sketch: OrderMinHash) -> Column:
    """For each starting point on the sorted hash ring, hash the next k-mers in text order."""
    size = F.size(ring)
    points = lit(
        [(i << 64) // sketch.n_hashes - (1 << 63) for i in range(sketch.n_hashes)]
    )
    bits = sequence(ceil(log2(size)), lit(0).cast("bigint"))

    def bisect_left(point: Column, strides: Column) -> Column:
        def advance(acc: Column, stride: Column) -> Column:
            return when(get(ring, acc + stride - 1) < point, acc + stride).otherwise(
                acc
            )

        return aggregate(strides, lit(0), advance)

    def hash_tuple(start: Column) -> Column:
        indices = sequence(start, start + least(size, lit(sketch.tuple_size)) - 1)
        positions = transform(
            indices, lambda i: ring[i % size].bitwiseAND(_POSITION_MASK)
        )
        ordered_kmers = transform(
            array_sort(positions), lambda pos: kmers[pos.cast("int")]
        )
        return F.hash(ordered_kmers)

    search_strides = transform(bits, lambda bit: F.pow(2, bit).cast("int"))
    starts = bind_once(
        search_strides,
        lambda strides: transform(points, lambda p: bisect_left(p, strides)),
    )
    return transform(starts, hash_tuple)


def fingerprint(text: Column, sketch: OrderMinHash = DEFAULT_SKETCH) -> Column:
    """Return ``n_hashes`` hashes of the full text. Null, empty and blank texts hash identically."""

    def sketch_kmers(kmers: Column) -> Column:
        grouped = sort_array(transform(kmers, _with_position))
        ring = sort_array(bind_once(grouped, _hash_with_occurrence))
        return bind_once(ring, lambda bound: _tuple_hashes(kmers, bound, sketch))

    symbols = regexp_extract_all(coalesce(text, lit("")), lit(_SYMBOL_PATTERN), 0)
    return bind_once(
        bind_once(symbols, lambda bound: _hash_kmers(bound, sketch.k)), sketch_kmers
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching hashes: 1 for identical texts, 0 for unrelated ones."""
    matches = array_remove(zip_with(left, right, lambda a, b: a == b), False)
    return F.size(matches) / F.size(left)


def as_hex(hashes: Column) -> Column:
    """Format a fingerprint as a string, with eight lowercase hex digits per hash."""

    def format_hash(value: Column) -> Column:
        return lpad(
            F.hex(value.cast("bigint").bitwiseAND(0xFFFFFFFF)), _HEX_DIGITS, "0"
        )

    return lower(array_join(transform(hashes, format_hash), ""))


def fingerprint_documents(
    docs: DataFrame, sketch: OrderMinHash = DEFAULT_SKETCH
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null ids.

    Long texts are not truncated, and null, empty and blank texts share a fingerprint. Hash ties are
    broken by position in the text. Other columns are ignored; empty input produces no rows.
    """
    hashes = fingerprint(col("text"), sketch)
    return document_texts(docs).select("doc_id", hashes.alias("fingerprint"))
