"""Column expressions for term weighting and scoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, log, rint, sqrt, try_divide

RANKING_DECIMALS = 6


def idf(n_docs: Column, doc_freq: Column) -> Column:
    """Compute smoothed inverse document frequency, which is 0 for a bucket in every document."""
    return log((n_docs + 1) / (doc_freq + 1))


def density_pct(n_entries: Column, num_features: int) -> Column:
    """Return the number of stored entries as a percentage of the vector size."""
    return n_entries * 100.0 / num_features


def quantize_score(score: Column) -> Column:
    """Quantize a score to whole millionths so that summation order does not affect ranking."""
    return rint(score * 10**RANKING_DECIMALS)


def cosine(a: Column, b: Column) -> Column:
    """Aggregate two vectors, given as one entry per row, into their cosine similarity.

    Null entries count as 0. Returns null if either vector has zero norm.
    """
    dot = coalesce(F.sum(a * b), lit(0.0))
    return try_divide(dot, sqrt(F.sum(a * a) * F.sum(b * b)))
