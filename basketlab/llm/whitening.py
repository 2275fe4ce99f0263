"""Whitening of embeddings from the exact characteristic polynomial of their scatter.

Vectors are rounded to integers, so sums and products over any number of rows
are exact and don't depend on how Spark splits them. The characteristic
polynomial of the scatter matrix is found modulo many primes, each by reduction
to Hessenberg form in some task, and put together by Chinese remainders. The
scatter's eigenvalues are the polynomial's roots. All roots are real, so the
number of sign changes of the shifted polynomial counts those above any point,
which isolates them to any precision. Inverse iteration with as many digits
then gives each component from the null space that belongs to its root.

Only sums, one row per pair of dimensions, reach the driver: vectors may be a
few hundred wide, and of any number.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.session import scratch_path

STEPS = 256             # an entry is counted in steps of 1/256
ROWS = 4_096            # vectors multiplied at once
LIMB = 20               # bits of an entry that are multiplied at once, so that doubles stay exact
EXTRA_BITS = 160        # of each root, beyond the scatter's own size
DIGITS = 120            # of the inverse iteration


def rounded(embeddings: DataFrame) -> DataFrame:
    """vec_id and x, the vector in whole steps, of rows whose entries are all finite."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                              F.col("embedding").cast("array<double>").alias("embedding"))
            .filter(F.coalesce(finite, F.lit(False)))
            .select("vec_id", F.transform("embedding", lambda c: F.floor(STEPS * c)).alias("x")))


def _whole(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of 64-bit integers, shorter ones filled up with zeros."""
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy()
    return out


def scatter(vectors: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number of rows n, sums S and n * sum(x x') - S S', all exact."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                x = _whole(batch.column(0).slice(start, ROWS), width)
                x = np.column_stack([x, np.ones(len(x), np.int64)])     # its products are the sums
                limbs = []
                while x.any():
                    low = x & ((1 << LIMB) - 1) if (x >> LIMB != x >> 63).any() else x
                    limbs.append(low.astype(float))
                    x = (x - low) >> LIMB
                for a in range(len(limbs)):
                    for b in range(len(limbs)):
                        part = (limbs[a].T @ limbs[b]).astype(np.int64)
                        i, j = np.nonzero(part)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(i), pa.array(j), pa.array(np.full(len(i), a + b)), pa.array(part[i, j])],
                            names=["i", "j", "limb", "part"])

    sums = (vectors.select("x").mapInArrow(run, "i long, j long, limb long, part long")
            .groupBy("i", "j", "limb").agg(F.sum("part").alias("part")).toPandas())
    total = np.zeros((width + 1, width + 1), object)
    for i, j, limb, part in sums.itertuples(index=False):
        total[i, j] += int(part) << (LIMB * int(limb))
    n, s = total[width, width], total[width, :width]
    return n, s.tolist(), n * total[:width, :width] - np.outer(s, s)


def primes(count: int) -> list[int]:
    """The largest primes below 2**31, found by Fermat tests that are exact in this range."""
    found, p = [], 2**31 - 1
    while len(found) < count:
        odd, twos = p - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        if all(pow(b, odd, p) == 1 or any(pow(b, odd << k, p) == p - 1 for k in range(twos)) for b in (2, 3, 5, 7)):
            found.append(p)
        p -= 2
    return found


def polynomials(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Characteristic polynomial of one matrix modulo each prime, lowest coefficient first.

    ``a`` holds the matrix once for every prime, already reduced.
    """
    h, d, each = a.astype(np.uint64), a.shape[1], np.arange(len(a))
    p = p.astype(np.uint64)
    one, two = p[:, None], p[:, None, None]

    def inverse(x: np.ndarray) -> np.ndarray:
        out, power, e = np.ones_like(x), x, p - np.uint64(2)
        while e.any():
            out = np.where(e & np.uint64(1) == 1, out * power % p, out)
            power, e = power * power % p, e >> np.uint64(1)
        return out

    for m in range(1, d - 1):
        pivot = m + np.argmax(h[:, m:, m - 1] != 0, axis=1)
        h[each, m], h[each, pivot] = h[each, pivot], h[each, m]
        h[each, :, m], h[each, :, pivot] = h[each, :, pivot], h[each, :, m]
        u = h[:, m + 1:, m - 1] * inverse(h[:, m, m - 1])[:, None] % one
        h[:, m + 1:] = (h[:, m + 1:] + (two - u[:, :, None]) * h[:, m, None] % two) % two
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1:] * u[:, None] % two).sum(axis=2)) % one
    found = np.zeros((len(a), d + 1, d + 1), np.uint64)
    found[:, 0, 0] = 1
    for m in range(1, d + 1):
        new = np.zeros((len(a), d + 1), np.uint64)
        new[:, 1:] = found[:, m - 1, :-1]
        below = np.ones(len(a), np.uint64)
        for i in range(m - 1, -1, -1):
            factor = (p - h[:, i, m - 1] * below % p) % p
            new = (new + factor[:, None] * found[:, i]) % one
            if i:
                below = below * h[:, i, i - 1] % p
        found[:, m] = new
    return found[:, d]


def characteristic_polynomial(spark: SparkSession, a: np.ndarray) -> list[int]:
    """Coefficients of det(z - a), lowest first, for a matrix without negative eigenvalues."""
    d, trace = len(a), int(np.trace(a))
    # the k-th coefficient is at most what k equal eigenvalues of this sum would give
    most = max(comb(d, k) * (trace // d + 1) ** k for k in range(d + 1))
    moduli = primes((2 * most).bit_length() // 30 + 1)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            p = part["p"].to_numpy()
            found = polynomials(np.stack([(a % int(q)).astype(np.int64) for q in p]), p)
            yield pd.DataFrame({"p": p, "c": list(found.astype(np.int64))})

    tasks = min(len(moduli), spark.sparkContext.defaultParallelism)
    rows = (spark.createDataFrame([(p,) for p in moduli], "p long").repartition(tasks)
            .mapInPandas(run, "p long, c array<long>").collect())
    product, out = 1, [0] * (d + 1)
    for p, c in rows:
        back = pow(product, -1, p)
        out = [x + product * ((int(r) - x) * back % p) for x, r in zip(out, c)]
        product *= p
    return [x - product if 2 * x > product else x for x in out]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots lie above a point, if all are real: the sign changes around it."""
    c = list(polynomial)
    for i in range(len(c) - 1):
        for k in range(len(c) - 2, i - 1, -1):
            c[k] += point * c[k + 1]
    signs = [x > 0 for x in c if x]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` largest positive roots in falling order, rounded up; equal ones repeat."""
    out: list[int] = []
    top = 1
    while roots_above(polynomial, top):
        top *= 2
    for k in range(min(count, roots_above(polynomial, 0))):
        low, high = 0, out[-1] if out else top      # more than k roots above low, at most k above high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(polynomial, middle) > k else (low, middle)
        out.append(high)
    return out


def null_vector(a: np.ndarray, root: Decimal, beside: list[np.ndarray]) -> np.ndarray:
    """Unit eigenvector of ``a`` for one root, at right angles to those of equal roots in ``beside``."""
    d = len(a)
    m = np.array([[Decimal(int(x)) for x in row] for row in a], object) - np.diag([root] * d)
    tiny = (abs(root) + 1) * Decimal(10) ** (10 - DIGITS)
    order, factors = [], []
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(m[k:, k])))
        m[[k, pivot]] = m[[pivot, k]]
        if abs(m[k, k]) < tiny:
            m[k, k] = tiny
        f = m[k + 1:, k] / m[k, k]
        m[k + 1:, k:] = m[k + 1:, k:] - np.outer(f, m[k, k:])
        order.append(pivot)
        factors.append(f)
    y = np.array([Decimal(1) / (i + 1 + len(beside)) + i % (2 + len(beside)) for i in range(d)], object)
    for _ in range(3):
        for k, (pivot, f) in enumerate(zip(order, factors)):
            y[[k, pivot]] = y[[pivot, k]]
            y[k + 1:] = y[k + 1:] - f * y[k]
        for k in range(d - 1, -1, -1):
            y[k] = (y[k] - (m[k, k + 1:] @ y[k + 1:] if k + 1 < d else 0)) / m[k, k]
        y = y / np.abs(y).max()
        for other in beside:
            y = y - (y @ other) * other
        y = y / (y @ y).sqrt()
    return y


def components(spark: SparkSession, a: np.ndarray, count: int) -> tuple[list[Decimal], list[np.ndarray]]:
    """The largest positive eigenvalues of an integer scatter matrix and their unit vectors."""
    d = len(a)
    polynomial = characteristic_polynomial(spark, a)
    bits = EXTRA_BITS
    fine = [c << (bits * (d - k)) for k, c in enumerate(polynomial)]    # its roots are 2**bits times as large
    found = largest_roots(fine, count)
    with localcontext() as context:
        context.prec = DIGITS + len(str(int(np.trace(a))))
        values = [Decimal(r) / (1 << bits) for r in found]
        vectors: list[np.ndarray] = []
        for k, root in enumerate(values):
            vectors.append(null_vector(a, root, [v for v, r in zip(vectors, found) if found[k] == r]))
    return values, vectors


def whiten(embeddings: DataFrame, count: int = 4) -> DataFrame:
    """Every vector on the ``count`` strongest components, each scaled to unit variance.

    Vectors that are null or hold a null or non-finite entry are dropped;
    shorter ones count as filled up with zeros. Entries become whole steps of
    1/256. The components are fitted on each distinct vector once (n vectors x
    with sums S): unit eigenvectors of their covariance, numbered from 1 by
    falling eigenvalue. Those without variance are left out, so a table with
    one distinct vector gives no rows. Returns for each row and component
    vec_id, component, n, deviation (the sum of (n*x - S)^2, exact; null beyond
    64 bits), whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of the whitened distinct vectors is
    from the identity, at most).
    """
    spark = embeddings.sparkSession
    rows = rounded(embeddings)
    path = scratch_path(spark, "whitening")
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    padded = F.when(F.size("x") < width, F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))
    rows.select(F.coalesce(padded, "x").alias("x")).distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    n, sums, a = scatter(distinct, width) if width else (0, [], np.zeros((0, 0), object))
    values, vectors = components(spark, a, count) if width and np.trace(a) else ([], [])
    made = len(values)
    # (x - S/n) on a component, over the root of its variance a/n^2
    scale = np.array([[float(c) for c in v] for v in vectors]).reshape(made, width)
    scale = scale.T * np.array([float(n / v.sqrt()) for v in values])
    mean = np.array([s / n for s in sums])
    shares = np.array([float(v / int(np.trace(a))) for v in values])
    low = np.array([s % (1 << 64) for s in sums], np.uint64).view(np.int64)

    def project(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        x = _whole(column, width)
        return x, (x - mean) @ scale

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, w = project(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in w.T], names=[f"w{k}" for k in range(made)])

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, w = project(batch.column(1))
            # integers wrap around, so the sum is right wherever it fits
            deviation = ((x * np.int64(n) - low) ** 2).sum(axis=1)
            fits = (((x - mean) * n) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            row = np.repeat(np.arange(len(x)), made)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, made + 1, dtype=np.int32), len(x))),
                 pa.array(deviation[row], mask=~fits[row]), pa.array(w.ravel()), pa.array(np.tile(shares, len(x)))],
                names=["vec_id", "component", "deviation", "whitened", "explained"])

    schema = "vec_id long, component int, deviation long, whitened double, explained double"
    if not made:
        return spark.createDataFrame([], schema.replace(" deviation", " n long, deviation") + ", identity_error double")
    pairs = [(i, j) for i in range(made) for j in range(i + 1)]
    errors = (distinct.mapInArrow(fitted, ", ".join(f"w{k} double" for k in range(made)))
              .agg(*[F.abs(F.covar_pop(f"w{i}", f"w{j}") - int(i == j)) for i, j in pairs]).first())
    return rows.mapInArrow(answers, schema).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(max(errors)).alias("identity_error"))
