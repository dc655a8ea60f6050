"""Near-duplicate embeddings by product quantisation with inverted lists.

Vectors are compared as unit vectors, where a cosine of at least ``c`` is a distance of at
most ``r = sqrt(2 - 2c)``. Coarse centroids divide the sphere into lists. If two such vectors
lie in different lists, the plane midway between the two centroids passes between them, so
one of them is within ``r / 2`` of it: each vector therefore probes all lists whose plane is
that near, and no pair is missed. In a list, vectors are held as codes of their residuals by
subspace. Table look-ups give a query's distance to the coded vectors; as the coding error is
known, those farther than ``r`` plus the error are ruled out, and the rest get an exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forja.llm.common import linked_groups, materialise, thin_links

SUBSPACES, CODES = 8, 256
MOST_LISTS = 4096     # coarse centroids; as many as the square root of the vectors below that
FITTED_PER_LIST = 40  # vectors the centroids are fitted on, for each of them
LIST_PART = 4_000     # coded vectors of one list that are searched in one go

_ROW = "list int, part int, is_query boolean, id long, n long, home int, probes binary, codes binary, error double, vector binary"


def k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of the rows of ``x``, started at evenly spaced rows."""
    centroids = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(x, centroids).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=k)
        order = np.argsort(nearest, kind="stable")
        used = np.flatnonzero(sizes)
        sums = np.add.reduceat(x[order], (np.cumsum(sizes) - sizes)[used], axis=0)
        centroids[used] = sums / sizes[used, None]
    return centroids


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between all rows."""
    return np.maximum((x ** 2).sum(1)[:, None] + (y ** 2).sum(1) - 2 * x @ y.T, 0)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x ** 2).sum(axis=1, keepdims=True))


class Quantiser:
    """Coarse centroids and residual codebooks, fitted on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int, radius: float) -> None:
        self.radius = radius
        self.centroids = k_means(sample, min(lists, len(sample)))
        self.gaps = np.sqrt(_distances(self.centroids, self.centroids))
        rest = sample - self.centroids[_distances(sample, self.centroids).argmin(axis=1)]
        self.cuts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [k_means(rest[:, cut], min(CODES, len(rest))) for cut in self.cuts]

    def probes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Home list of each vector, and which other lists it must search."""
        far = _distances(x, self.centroids)
        home = far.argmin(axis=1)
        to_plane = far - far[np.arange(len(x)), home][:, None]
        near = to_plane <= 2 * self.gaps[home] * (self.radius / 2 + 1e-6) + 1e-9
        near[np.arange(len(x)), home] = False
        return home, near

    def code(self, x: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals and the distance between each vector and what its code says."""
        rest = x - self.centroids[home]
        codes = np.column_stack([_distances(rest[:, c], b).argmin(axis=1) for c, b in zip(self.cuts, self.books)])
        error = sum(((rest[:, c] - b[codes[:, i]]) ** 2).sum(axis=1) for i, (c, b) in enumerate(zip(self.cuts, self.books)))
        return codes.astype(np.uint8), np.sqrt(error)

    def candidates(self, queries: np.ndarray, here: int, codes: np.ndarray, error: np.ndarray) -> tuple:
        """Pairs (query, coded vector of list ``here``) that may be within the radius."""
        rest = queries - self.centroids[here]
        total = np.zeros((len(queries), len(codes)), np.float32)
        for i, (cut, book) in enumerate(zip(self.cuts, self.books)):
            total += _distances(rest[:, cut], book).astype(np.float32)[:, codes[:, i]]
        return np.nonzero(total <= ((self.radius + error) ** 2 + 1e-4).astype(np.float32))


def _spread(quantiser: Quantiser, parts: np.ndarray, kind: type):
    """Index rows and query rows of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1_000):
                rows = whole.slice(at, 1_000)
                ids, n = rows["id"].to_numpy(), rows["n"].to_numpy()
                raw = np.array(rows["vector"].to_pylist(), kind)
                x = unit(raw.astype(np.float64))
                home, near = quantiser.probes(x)
                codes, error = quantiser.code(x, home)
                vectors, out = [v.tobytes() for v in raw], []
                for i in range(len(ids)):
                    other, h = np.flatnonzero(near[i]), int(home[i])
                    common = (int(ids[i]), int(n[i]), h)
                    out.append((h, int(ids[i]) % int(parts[h]), False, *common, other.astype("<i4").tobytes(),
                                codes[i].tobytes(), float(error[i]), vectors[i]))
                    out += [(int(c), part, True, *common, None, None, None, vectors[i])
                            for c in (h, *other) for part in range(parts[c])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), _TYPES.values())], list(_TYPES))

    return run


_TYPES = {"list": pa.int32(), "part": pa.int32(), "is_query": pa.bool_(), "id": pa.int64(), "n": pa.int64(), "home": pa.int32(),
          "probes": pa.binary(), "codes": pa.binary(), "error": pa.float64(), "vector": pa.binary()}


def _search(quantiser: Quantiser, cosine: float, kind: type):
    """Links of the queries with the coded vectors of their list part, which come first."""

    def matrix(column: pa.Array, dtype: type) -> np.ndarray:
        values = column.to_pylist()
        return np.frombuffer(b"".join(values), dtype).reshape(len(values), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key, index = [], None, None
        for rows in batches:
            marks = np.column_stack([rows[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("list", "part", "is_query")])
            starts = np.flatnonzero(np.r_[True, (marks[1:] != marks[:-1]).any(axis=1)]).tolist()
            for a, b in zip(starts, [*starts[1:], len(marks)]):
                here, part, is_query = marks[a].tolist()
                run_rows = rows.slice(a, b - a)
                if not is_query:
                    held = [*held, run_rows] if (here, part) == key else [run_rows]
                    key, index = (here, part), None
                    continue
                if (here, part) != key:
                    continue  # no coded vector in this part
                if index is None:
                    table = pa.Table.from_batches(held).combine_chunks()
                    raw = matrix(table["vector"], kind).astype(np.float64)
                    index = (table["id"].to_numpy(), table["n"].to_numpy(), table["probes"].to_pylist(), raw,
                             matrix(table["codes"], np.uint8), table["error"].to_numpy())
                for at in range(0, b - a, 500):
                    yield from link(here, run_rows.slice(at, 500), index)

    def link(here: int, rows: pa.RecordBatch, index: tuple) -> Iterator[pa.RecordBatch]:
        ids, n, probes, raw, codes, error = index
        q_ids, q_n, q_home = (rows[c].to_numpy() for c in ("id", "n", "home"))
        q_raw = matrix(rows["vector"], kind).astype(np.float64)
        q, i = quantiser.candidates(unit(q_raw), here, codes, error)
        first = (q_home[q] != here) | (q_ids[q] < ids[i])  # within a list each pair comes up twice
        q, i = q[first], i[first]
        x, y = unit(q_raw[q]) if len(q) else q_raw[:0], unit(raw[i]) if len(i) else raw[:0]
        close = (x * y).sum(axis=1) >= cosine
        q, i = q[close], i[close]
        # Across lists a pair may also come up in the query's own list; the smaller list counts it.
        again = [h < here and h in np.frombuffer(probes[j], "<i4") for h, j in zip(q_home[q].tolist(), i.tolist())]
        once = ~np.array(again, bool)
        q, i = q[once], i[once]
        if len(q):
            nodes, at = np.unique(np.concatenate([q_ids[q], ids[i]]), return_inverse=True)
            links = np.bincount(at, np.concatenate([n[i], q_n[q]])).astype(np.int64)
            a, b = thin_links([(q_ids[q], ids[i])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([nodes, a])), pa.array([None] * len(nodes) + b.tolist(), pa.int64()),
                 pa.array(np.concatenate([links, np.zeros(len(a), np.int64)]))], ["a", "b", "n"])

    return run


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _links(vectors: DataFrame, total: int, cosine: float, kind: type) -> DataFrame:
    """Links among ``total`` distinct vectors of one length, and how many rows each vector is near."""
    lists = min(MOST_LISTS, max(1, int(total ** 0.5)))
    sample = vectors.orderBy(F.xxhash64("id")).limit(lists * FITTED_PER_LIST).select("vector").toArrow()
    quantiser = Quantiser(unit(np.array(sample["vector"].to_pylist(), np.float64)), lists, float(np.sqrt(max(0, 2 - 2 * cosine))))

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            x = unit(np.array(part["vector"].to_pylist(), np.float64)) if part.num_rows else np.zeros((0, 1))
            found = _distances(x, quantiser.centroids).argmin(axis=1) if len(x) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32())], ["list"])

    # One row per list.
    sizes = {r.list: r["count"] for r in vectors.select("vector").mapInArrow(homes, "list int").groupBy("list").count().collect()}
    parts = np.array([1 + sizes.get(c, 0) // LIST_PART for c in range(len(quantiser.centroids))])
    return materialise(vectors.select("id", "n", "vector").mapInArrow(_spread(quantiser, parts, kind), _ROW)
                       .repartition("list", "part").sortWithinPartitions("list", "part", "is_query", "id")
                       .mapInArrow(_search(quantiser, cosine, kind), "a long, b long, n long"), "vector-links")


def embedding_links(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine``.

    Returns one row per row of ``vectors`` (``vec_id``, ``embedding``): ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest id reachable over links, its own
    included) and ``kept`` (whether that is its own). Equal vectors are compared once. Vectors
    that are NULL, empty, zero or hold a NULL or non-finite component link with nothing. Vectors
    of different lengths have no cosine, so each length is searched on its own. Rows that repeat
    an id are vectors of their own; those without one link like any other, but name a group only
    if all of its rows lack an id. An empty table gives an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    kind = np.float32 if dict(vectors.dtypes)["embedding"] == "array<float>" else np.float64
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", _usable(F.col("embedding")).alias("usable"))
    # Numbered, as ids may repeat or be missing; written, so that the numbers stay.
    distinct = materialise(rows.where("usable").groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("n"))
                           .select(F.monotonically_increasing_id().alias("id"), "first", "n", F.col("embedding").alias("vector")),
                           "distinct-vectors")
    edges = spark.createDataFrame([], "a long, b long, n long")
    # One row per length, of which a table has as many as models that made its vectors.
    for length, total in distinct.groupBy(F.size("vector")).count().collect():
        edges = edges.union(_links(distinct.where(F.size("vector") == length), total, cosine, kind))
    counts = edges.groupBy("a").agg(F.sum("n").alias("near"))
    groups = linked_groups(edges.where("b IS NOT NULL").select("a", "b"))
    names = (groups.join(distinct.select("id", "first"), F.col("node") == F.col("id"))
             .groupBy(F.col("component").alias("_component")).agg(F.min("first").alias("smallest")))
    named = groups.join(names, F.col("component") == F.col("_component")).select("node", "smallest", F.lit(True).alias("grouped"))
    found = (distinct.join(counts, F.col("id") == F.col("a"), "left").join(named, F.col("id") == F.col("node"), "left")
             .select(F.col("vector").alias("_vector"), (F.coalesce("near", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                     F.when(F.col("grouped"), F.col("smallest")).otherwise(F.col("first")).alias("component_id")))
    linked = F.col("n_links").isNotNull()
    return (rows.withColumn("_key", F.when(F.col("usable"), F.col("embedding")))
            .join(found, F.col("_key") == F.col("_vector"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(linked, F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
