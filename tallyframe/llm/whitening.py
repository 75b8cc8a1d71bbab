"""Whitening of embeddings by exact principal components.

Entries become whole numbers, so the scatter of the distinct vectors is an integer
matrix and its characteristic polynomial has integer coefficients. These are found
exactly: modulo many primes by Hessenberg reduction, then joined by the Chinese
remainder theorem. All roots are real, so the signs of the shifted polynomial count
the roots above any point; that isolates the largest ones to any precision. Each
component then solves the null space at its root by inverse iteration, in fixed-point
integers. Close and repeated eigenvalues cost no accuracy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import fresh_folder
from tallyframe.sources.tables import read_table

SCALE = 256
COMPONENTS = 4
# Binary digits after the point of eigenvalues and components while they are computed.
ROOT_BITS = 128
VECTOR_BITS = 192
LONG = 2.0**63


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, x)`` with ``x = floor(scale * entry)``, without vectors that are null, empty or hold null, NaN or infinity."""
    finite = F.forall("embedding", lambda e: e.isNotNull() & (F.abs(e.cast("double")) < float("inf")))
    x = F.transform("embedding", lambda e: F.floor(e.cast("double") * scale).cast("bigint"))
    return embeddings.where(finite & (F.size("embedding") > 0)).select(F.col("vec_id").cast("bigint").alias("vec_id"), x.alias("x"))


def matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def moments(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, sums and sums of products of the rows' ``x``, all exact.

    Tasks send one row for each entry of the matrix, which Spark adds up; only the
    totals, as many as the vectors' size squared, reach the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            x = np.column_stack([np.ones(batch.num_rows, np.int64), matrix(batch, size)])
            largest = max(1, int(np.abs(x).max(initial=1)))
            step = 2**53 // largest**2  # rows whose products add up exactly in doubles
            if step:
                for start in range(0, len(x), step):
                    part = x[start : start + step].astype(float)
                    total += (part.T @ part).astype(np.int64).astype(object)
            else:
                total += x.astype(object).T @ x.astype(object)
        if total[0, 0]:
            values = pa.array([Decimal(v) for v in total[np.triu_indices(size + 1)]], pa.decimal128(38, 0))
            yield pa.record_batch([pa.array(np.arange(len(values))), values], ["place", "total"])

    sums = vectors.select("x").mapInArrow(add, "place bigint, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    out = np.zeros((size + 1, size + 1), object)
    rows, columns = np.triu_indices(size + 1)
    for place, total in sums.collect():
        out[rows[place], columns[place]] = out[columns[place], rows[place]] = int(total)
    return out[0, 0], out[0, 1:], out[1:, 1:]


def primes(count: int) -> list[int]:
    """The largest primes below 2**31."""
    found: list[int] = []
    n = 2**31 - 1
    while len(found) < count:
        odd, twos = (n - 1) // (n - 1 & 1 - n), (n - 1 & 1 - n).bit_length() - 1
        # These bases decide every number below 3,215,031,751.
        if all(pow(a, odd, n) == 1 or any(pow(a, odd << k, n) == n - 1 for k in range(twos)) for a in (2, 3, 5, 7)):
            found.append(n)
        n -= 2
    return found


def polynomials(scatter: np.ndarray, moduli: list[int]) -> np.ndarray:
    """Characteristic polynomial of the matrix modulo each prime, lowest power first."""
    size, p = len(scatter), np.array(moduli, np.int64)
    row, block = p[:, None], p[:, None, None]
    h = np.stack([(scatter % q).astype(np.int64) for q in moduli])
    each = np.arange(len(p))
    for m in range(1, size - 1):
        # Bring a row whose entry is not zero below the diagonal, and its column likewise.
        swap = m + (h[:, m:, m - 1] != 0).argmax(axis=1)
        h[each, m], h[each, swap] = h[each, swap], h[each, m].copy()
        h[each, :, m], h[each, :, swap] = h[each, :, swap], h[each, :, m].copy()
        inverse = np.array([pow(a, q - 2, q) for a, q in zip(h[:, m, m - 1].tolist(), moduli, strict=True)])
        u = h[:, m + 1 :, m - 1] * inverse[:, None] % row
        h[:, m + 1 :] = (h[:, m + 1 :] - u[:, :, None] * h[:, m, None] % block) % block
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1 :] * u[:, None] % block).sum(axis=2)) % row
    made = np.zeros((len(p), size + 1, size + 1), np.int64)
    made[:, 0, 0] = 1
    below = np.ones((len(p), size), np.int64)  # products of the entries below the diagonal, up to column k
    for k in range(size):
        if k:
            below[:, :k] = below[:, :k] * h[:, k, k - 1, None] % row
        factors = h[:, : k + 1, k] * below[:, : k + 1] % row
        made[:, k + 1, 1:] = made[:, k, :-1]
        made[:, k + 1] = (made[:, k + 1] - (factors[:, :, None] * made[:, : k + 1] % block).sum(axis=1)) % row
    return made[:, size]


def characteristic(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Integer coefficients of the characteristic polynomial, lowest power first.

    The primes are dealt to tasks, so long vectors only need more of them. The
    scatter has no negative eigenvalue, so its trace bounds every coefficient.
    """
    size = len(scatter)
    trace = max(1, int(np.trace(scatter)))
    mean_bits = math.log2(trace) - math.log2(size)
    bits = max(math.log2(math.comb(size, k)) + k * mean_bits for k in range(size + 1))
    moduli = primes(math.ceil((bits + 8) / 30.99))
    shared = spark.sparkContext.broadcast(scatter)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0).to_pylist()
            for some in range(0, len(numbers), 16):
                mine = [moduli[i] for i in numbers[some : some + 16]]
                rests = pa.array(polynomials(shared.value, mine).tolist(), pa.list_(pa.int64()))
                yield pa.record_batch([pa.array(mine, pa.int64()), rests], ["prime", "rests"])

    tasks = min(len(moduli), max(1, spark.sparkContext.defaultParallelism))
    rests = spark.range(0, len(moduli), 1, tasks).mapInArrow(reduce, "prime bigint, rests array<bigint>").collect()
    product = math.prod(moduli)
    total = [0] * (size + 1)
    for prime, rest in rests:
        others = product // prime
        weight = others * pow(others, -1, prime)
        total = [a + weight * b for a, b in zip(total, rest, strict=True)]
    return [x - product if x > product // 2 else x for x in (t % product for t in total)]


def above(polynomial: list[int], point: int) -> int:
    """How many roots exceed the point, repeated roots counted each time: sign changes after a shift to it."""
    shifted = polynomial[:]
    for start in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, start - 1, -1):
            shifted[i] += point * shifted[i + 1]
    signs = [x > 0 for x in shifted if x]
    return sum(a != b for a, b in pairwise(signs))


def largest_roots(polynomial: list[int], count: int, bits: int = ROOT_BITS) -> list[int]:
    """The largest roots times ``2**bits``, rounded down, when all roots are real and none is negative."""
    degree = len(polynomial) - 1
    scaled = [c << bits * (degree - i) for i, c in enumerate(polynomial)]
    top = max(1, -scaled[-2]) if degree else 1  # the sum of the roots
    roots = []
    for k in range(1, count + 1):
        low, high = -1, roots[-1] + 1 if roots else top
        below, over = degree, above(scaled, high)
        while high - low > 1 and below - over > 1:
            middle = (low + high) // 2
            here = above(scaled, middle)
            if here >= k:
                low, below = middle, here
            else:
                high, over = middle, here
        # One root is left in between: the polynomial changes its sign there.
        end = value(scaled, high) > 0 if value(scaled, high) else over % 2 == 0
        while high - low > 1:
            middle = (low + high) // 2
            here = value(scaled, middle)
            if here and (here > 0) == end or not here:
                high = middle
            else:
                low = middle
        roots.append(high if value(scaled, high) == 0 else low)
    return roots


def value(polynomial: list[int], point: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * point + c
    return total


def null_vectors(scatter: np.ndarray, roots: list[int], bits: int = VECTOR_BITS) -> list[np.ndarray]:
    """A unit vector for each root, by inverse iteration; vectors of equal roots are orthogonal."""
    size, trace = len(scatter), int(np.trace(scatter))
    one = 1 << bits
    starts = np.random.default_rng(1).integers(1 << 20, 1 << 21, (len(roots), size)).astype(object) << (bits - 20)
    found: list[np.ndarray] = []
    for root, vector in zip(roots, starts, strict=True):
        a = (scatter << bits) // trace
        a[np.diag_indices(size)] -= (root << bits) // (trace << ROOT_BITS)
        order = np.arange(size)
        for k in range(size):
            best = k + int(np.abs(a[k:, k]).argmax())
            a[[k, best]], order[[k, best]] = a[[best, k]], order[[best, k]]
            a[k, k] = a[k, k] or 1
            a[k + 1 :, k] = (a[k + 1 :, k] << bits) // a[k, k]
            a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :]) >> bits
        for _ in range(3):
            vector = vector[order]
            for k in range(size):
                vector[k + 1 :] -= a[k + 1 :, k] * vector[k] >> bits
            for k in reversed(range(size)):
                vector[k] = (vector[k] << bits) // a[k, k]
                vector[:k] -= a[:k, k] * vector[k] >> bits
            for _ in range(2):
                vector = vector * one // math.isqrt(int(vector @ vector))
                for other in found:
                    vector = vector - (other * (int(vector @ other) >> bits) >> bits)
            vector = vector * one // math.isqrt(int(vector @ vector))
        found.append(vector)
    return [np.array([x / one for x in v]) for v in found]


def whiten(spark: SparkSession, embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for each usable row and component.

    Every distinct vector counts once in the fit, however many rows hold it: ``n``
    is their number. ``deviation`` is ``n**2`` times the squared distance from the
    mean, null where it exceeds a long. A component without variance has no whitened
    value. Vectors of another than the most frequent size are left out (of equally
    frequent sizes, the larger stays), as are null ones and those with null or
    infinite entries. Rows with equal ids are separate rows; an empty table gives none.
    """
    vectors = whole_vectors(embeddings)
    folder = fresh_folder(spark, "whitening")
    vectors.select("x").distinct().write.parquet(folder)
    fit = spark.read.parquet(folder)
    sizes = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = (
        "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    )
    if sizes is None:
        return spark.createDataFrame([], schema)
    size = sizes["size"]
    vectors, fit = (df.where(F.size("x") == size) for df in (vectors, fit))
    n, sums, products = moments(fit, size)
    scatter = products * n - np.outer(sums, sums)
    trace = int(np.trace(scatter))
    count = min(components, size)
    if trace:
        roots = largest_roots(characteristic(spark, scatter), count)
        axes = np.array(null_vectors(scatter, roots))
    else:
        roots, axes = [0] * count, np.zeros((count, size))
    one = 1 << ROOT_BITS
    # The scatter is n squared times the covariance.
    deviations = np.array([math.sqrt(r / one) / n if r > 0 else np.nan for r in roots])
    explained = [r / (trace << ROOT_BITS) if trace else 0.0 for r in roots]
    mean = np.array([s / n for s in sums])

    def project(x: np.ndarray) -> np.ndarray:
        return (x - mean) @ axes.T / deviations

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for batch in batches:
            made = project(matrix(batch, size))
            total += made.T @ made
        yield pa.record_batch([pa.array(np.arange(count**2)), pa.array(total.ravel())], ["place", "total"])

    covariance = np.zeros(count**2)
    for place, total in fit.mapInArrow(spread, "place bigint, total double").groupBy("place").agg(F.sum("total")).collect():
        covariance[place] = total / n
    error = float(np.nanmax(np.abs(covariance.reshape(count, count) - np.eye(count)), initial=0.0))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch, size)
            about = ((x.astype(float) * n - sums.astype(float)) ** 2).sum(axis=1)
            # Whole numbers wrap around in 64 bits, so a result that fits is exact.
            apart = x.astype(np.uint64) * np.uint64(n) - np.array([s % 2**64 for s in sums], np.uint64)
            exact = (apart * apart).sum(axis=1, dtype=np.uint64).astype(np.int64)
            deviation = pa.array(exact, mask=(about > LONG * 1.001) | (exact < 0))
            made = project(x)
            each = np.repeat(np.arange(batch.num_rows), count)
            columns = [
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(each), n)), deviation.take(pa.array(each)), pa.array(made.ravel(), from_pandas=True),
                pa.array(np.tile(explained, batch.num_rows)), pa.array(np.full(len(each), error)),
            ]
            yield pa.record_batch(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(rows, schema)


def whiten_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first components of all embeddings, whitened."""
    return whiten(spark, read_table(spark, tables_dir, "embeddings"))
