"""Product quantisation of vectors with metric trees.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry in
the codebook of its position, learned by k-means. Every block of vectors has a metric tree
for each part. Trees grow from the middle: parts that lie far apart become anchors and
take what is nearest to them; from there balls are merged upwards, two by two, and
large ones are split downwards. A ball keeps the sum and the number of its parts. To
assign the parts, a ball gets the entries that may be nearest to anything in the ball
around it and passes on those that still may be; when one is left, it owns the
ball and gets its sum at once.

The trees are built once and serve all rounds. Only sums for each entry leave the tasks.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.operators.ordering import join_null_safe

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Scaled components stop here, so that sums of squares fit 64 bits.
GREATEST = 1 << 24
LEAF_ROWS = 64


def finite(vector: Column) -> Column:
    """Whether a vector is present and all its components are finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def integers(vectors: list, width: int, scale: int = SCALE) -> np.ndarray:
    """Rounded-down multiples, shape (rows, parts, width); short vectors end in zeros."""
    out = np.zeros((len(vectors), PARTS * width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return np.clip(np.floor(out * scale), -GREATEST, GREATEST).astype(np.int64).reshape(len(vectors), PARTS, width)


class Ball:
    """Some rows of ``points`` with their centre, radius and sum."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, inner: tuple[Ball, ...] = ()):
        held = points[rows]
        self.rows, self.inner, self.sum = rows, inner, held.sum(0)
        self.size = 1 + sum(b.size for b in inner)
        self.centre = self.sum / len(rows)
        self.radius = float(np.sqrt(((held - self.centre) ** 2).sum(1).max()))


def anchored(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Deal ``rows`` to about as many anchors as each of them then has rows."""
    held = points[rows].astype(float)
    near, owner = ((held - held[0]) ** 2).sum(1), np.zeros(len(rows), np.int64)
    for anchor in range(1, int(np.ceil(np.sqrt(len(rows))))):
        far = near.argmax()
        if near[far] == 0:
            break
        reach = ((held - held[far]) ** 2).sum(1)
        nearer = reach < near
        near[nearer], owner[nearer] = reach[nearer], anchor
    return [rows[owner == a] for a in range(owner.max() + 1) if (owner == a).any()]


def middle_out(points: np.ndarray, rows: np.ndarray) -> Ball:
    """A metric tree over ``rows``: anchors first, then the levels below and above them."""
    groups = anchored(points, rows) if len(rows) > LEAF_ROWS else [rows]
    if len(groups) == 1:
        return Ball(points, rows)
    balls = [middle_out(points, g) for g in groups]
    centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    # Radius of the ball around each two: those that fit best merge first.
    joint = np.sqrt(((centres[:, None] - centres) ** 2).sum(2)) + radii[:, None] + radii
    np.fill_diagonal(joint, np.inf)
    for _ in range(len(balls) - 1):
        i, j = divmod(int(joint.argmin()), len(balls))
        merged = balls[i] = Ball(points, np.concatenate([balls[i].rows, balls[j].rows]), (balls[i], balls[j]))
        centres[i], radii[i] = merged.centre, merged.radius
        joint[j], joint[:, j] = np.inf, np.inf
        alive = np.isfinite(joint[i])
        joint[i, alive] = joint[alive, i] = (np.sqrt(((centres - merged.centre) ** 2).sum(1)) + radii + merged.radius)[alive]
    return merged


def packed(ball: Ball) -> tuple[np.ndarray, list[tuple]]:
    """The tree as rows in depth-first order and balls (first row, rows, centre, radius, sum, number of the next ball beside it)."""
    order, balls, waiting = [], [], [(ball, 0)]
    while waiting:
        b, first = waiting.pop()
        balls.append((first, len(b.rows), b.centre, b.radius, b.sum, len(balls) + b.size))
        if b.inner:
            left, right = b.inner
            waiting += [(right, first + len(left.rows)), (left, first)]
        else:
            order.append(b.rows)
    return np.concatenate(order), balls


def dealt(points: np.ndarray, balls: list[tuple], entries: np.ndarray) -> Iterator[tuple[slice, np.ndarray | int, np.ndarray | None]]:
    """Assign the parts of a tree, whose ``points`` come in its order, to their nearest entries.

    Yields slices of points with the entry that owns them all and their sum, or with one entry each.
    """
    apart = np.sqrt(((entries[:, None] - entries) ** 2).sum(2).astype(float))
    waiting = [(0, np.arange(len(entries)))]
    while waiting:
        number, may = waiting.pop()
        first, count, centre, radius, total, after = balls[number]
        reach = ((entries[may] - centre) ** 2).sum(1)
        best = reach.argmin()
        # Farther than the best entry from every point of the ball; what is equal but for rounding stays.
        may = may[reach - reach[best] <= 2 * radius * apart[may[best], may] * (1 + 1e-9) + 1e-6 * (1 + reach[best])]
        here = slice(first, first + count)
        if len(may) == 1:
            yield here, int(may[0]), total
        elif after == number + 1:
            squares = ((points[here, None] - entries[may]) ** 2).sum(2)
            yield here, may[squares.argmin(1)], None
        else:
            waiting += [(number + 1, may), (balls[number + 1][5], may)]


def grown(width: int):
    """Turns rows (key, label, vector) into one row per block: the keys and labels, and the trees of all parts."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            points = integers(batch.column("vector").to_pylist(), width)
            trees = []
            for part in range(PARTS):
                own = np.ascontiguousarray(points[:, part])
                order, balls = packed(middle_out(own, np.arange(len(own))))
                trees.append((order, own[order].astype(np.int32), balls))
            names, sink = batch.select(["key", "label"]), pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, names.schema) as out:
                out.write_batch(names)
            yield pa.record_batch({"names": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                                   "trees": pa.array([pickle.dumps(trees)], pa.binary())})
    return build


def totalled(codebooks: np.ndarray):
    """Turns blocks into sums of the parts that each entry owns: ``part``, ``entry``, ``place``, ``total``, ``count``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for block in batch.column("trees"):
                for part, (_, points, balls) in enumerate(pickle.loads(block.as_py())):
                    for here, entry, total in dealt(points.astype(np.int64), balls, codebooks[part]):
                        if total is None:
                            np.add.at(sums[part], entry, points[here])
                            np.add.at(counts[part], entry, 1)
                        else:
                            sums[part, entry] += total
                            counts[part, entry] += here.stop - here.start
        part, entry, place = (x.ravel() for x in np.indices(codebooks.shape, np.int32))
        yield pa.record_batch({"part": part, "entry": entry, "place": place, "total": sums.ravel(),
                               "count": np.repeat(counts.ravel(), codebooks.shape[2])})
    return add


def coded(codebooks: np.ndarray):
    """Turns blocks into rows (key, label, code, error)."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, block in zip(batch.column("names"), batch.column("trees")):
                with pa.ipc.open_stream(names.as_py()) as held:
                    names = held.read_next_batch()
                codes, errors = np.zeros((names.num_rows, PARTS), np.uint8), np.zeros(names.num_rows, np.int64)
                for part, (order, points, balls) in enumerate(pickle.loads(block.as_py())):
                    for here, entry, _ in dealt(points.astype(np.int64), balls, codebooks[part]):
                        codes[order[here], part] = entry
                        errors[order[here]] += ((points[here] - codebooks[part][entry]) ** 2).sum(1)
                yield pa.record_batch({"key": names.column("key"), "label": names.column("label"),
                                       "code": pa.array([c.tobytes().hex() for c in codes], pa.string()), "error": errors})
    return assign


def codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
          entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors as ``key``, ``label``, ``code`` and ``error``, and the codebooks (part, entry, place).

    Codebooks start as the vectors of the smallest keys, NULL last, and have up to 256 entries. Vectors that are NULL or
    hold anything but finite numbers are left out. Shorter vectors count as followed by zeros, as do
    all where the length is no multiple of 16; components beyond +-65536 as that. Repeated rows are coded alike.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector")).where(finite(F.col("vector")))
    width = -(-(rows.agg(F.max(F.size("vector"))).first()[0] or 1) // PARTS)
    first = rows.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()
    codebooks = integers([r.vector for r in first], width).transpose(1, 0, 2).copy()
    blocks = stored(rows.mapInArrow(grown(width), "names binary, trees binary"), "trees")
    for _ in range(rounds if len(first) else 0):
        # As many rows as the codebooks have numbers.
        found = blocks.mapInArrow(totalled(codebooks), "part int, entry int, place int, total long, count long").groupBy(
            "part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).where("count > 0").collect()
        for r in found:
            codebooks[r["part"], r["entry"], r["place"]] = r["total"] // r["count"]
    types = dict(rows.dtypes)
    return stored(blocks.mapInArrow(coded(codebooks), f"key {types['key']}, label {types['label']}, code string, error long"), "codes"), codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' numbers in order, comma-joined."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes and squared errors of all embeddings, with the errors of each label."""
    coded_rows, codebooks = codes(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    labels = coded_rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_null_safe(coded_rows, labels, ["label"]).select(
        F.col("key").alias("vec_id"), "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))
