"""Bottom-k fingerprints of texts: the k smallest hashes of a text's word shingles.

Fingerprints of parts merge into the fingerprint of the whole, and two of them estimate how
much the shingle sets resemble or contain each other and how many distinct shingles there are.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from covermap.llm.words import distinct, shingle_set, text_slices, word_hashes
from covermap.session import ship_package

SHINGLE_WORDS = 5
SIZE = 128
ROWS_AT_ONCE = 512


def sketch(shingles: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The ``size`` smallest of sorted distinct shingle hashes."""
    return shingles[:size].copy()


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """Sketch of the union of two sets from their sketches."""
    return distinct(np.concatenate([a, b]))[:size]


def distinct_count(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0**64 / (float(a[-1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated Jaccard similarity of two sets; two empty sets are alike. Exact when their
    union has fewer than ``size`` shingles."""
    union = merge(a, b, size)
    if not len(union):
        return 1.0
    return np.intersect1d(np.intersect1d(a, b, assume_unique=True), union, assume_unique=True).size / len(union)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first set that the second one holds; an empty set is held by any."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, size) * distinct_count(merge(a, b, size), size)
    return min(1.0, shared / distinct_count(a, size))


def to_text(a: np.ndarray) -> str:
    return base64.b64encode(a.astype("<u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), dtype="<u8").astype(np.uint64)


def sketches(texts: list[str | None], shingle_words: int = SHINGLE_WORDS, size: int = SIZE) -> list[np.ndarray]:
    """One sketch for each text; a null or wordless text has an empty one."""
    out = []
    for begin, end in text_slices(texts):
        hashes, at = word_hashes(texts[begin:end])
        out += [sketch(shingle_set(hashes[i:j], shingle_words), size) for i, j in zip(at, at[1:])]
    return out


def fingerprint_column(spark: SparkSession, text: Column | str, shingle_words: int = SHINGLE_WORDS,
                       size: int = SIZE) -> Column:
    """Fingerprint of each whole text, as text. Equal texts have equal fingerprints; a null or
    wordless text has an empty one; a text of fewer words than a shingle is one shingle."""
    ship_package(spark)

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        # Few rows at a time, so that a large batch isn't held twice.
        parts = (texts.slice(at, ROWS_AT_ONCE).to_pylist() for at in range(0, len(texts), ROWS_AT_ONCE))
        return pa.array([to_text(s) for part in parts for s in sketches(part, shingle_words, size)], pa.string())

    return fingerprints(text)


def _hashes(fingerprint: Column) -> Column:
    """The hashes behind a fingerprint in ascending order, as hexadecimal texts."""
    return F.regexp_extract_all(F.hex(F.unbase64(F.coalesce(fingerprint, F.lit("")))), F.lit("(.{16})"), 1)


def resemblance_column(spark: SparkSession, a: Column | str, b: Column | str, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity of the shingle sets behind two fingerprints, 0 to 1, as
    :func:`resemblance` gives it. A missing fingerprint counts as empty.

    Spark's own functions suffice, so no Python workers run beside those that fingerprint. The
    hashes are in order: of the union's members up to the n-th shared hash, its places in both
    sets count all, and n of them twice.
    """
    def of_sets(sets: Column) -> Column:
        x, y = sets["x"], sets["y"]
        shared = F.array_intersect(x, y)
        among_least = F.filter(shared, lambda h, i: F.array_position(x, h) + F.array_position(y, h) - i - 1 <= size)
        union = F.least(F.lit(size), F.size(x) + F.size(y) - F.size(shared))
        return F.when(union == 0, 1.0).otherwise(F.size(among_least) / union)

    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    # A lambda's variable holds the two sets, which would be taken apart again at each use otherwise.
    return F.get(F.transform(F.array(F.struct(_hashes(a).alias("x"), _hashes(b).alias("y"))), of_sets), 0)
