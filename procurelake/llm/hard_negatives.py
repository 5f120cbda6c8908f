"""Hard negatives for training on vectors: the rows of other labels that come close to an anchor's positives.

Anchors are clustered by direction. No member of a cluster can score higher with a row than the row's length and its
angle to the cluster allow, so each cluster sorts the rows by that bound once. Every member walks down this shared list
and stops where no later row can still count. So the results are exact, and only rows of low bounds are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.session import materialize

# Rows that meet in one task: anchors, and rows that they are compared with.
ANCHORS, ROWS = 8192, 131_072
# Fewer rows than this aren't split further to keep more tasks busy.
LEAST_ROWS = 4096
CLUSTERS = 64
# Anchors to which the clusters are fitted.
SAMPLE = 10_000
EXACT = 2**53  # whole numbers that a double holds exactly
SLACK = 1e-6  # more than rounding can take from a bound

FOUND = pa.schema({"anchor_id": pa.int64(), "band": pa.int32(), "other_id": pa.int64(), "score": pa.int64()})


def usable_rows(rows: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector) with whole numbers floor(scale * x), one row for each id, without incomplete ones."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col(vector_col).cast("array<double>")
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    whole = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite)).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    )
    return whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width``; a shorter one goes on with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def directions(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Centres of clusters by angle, by ten passes of k-means."""
    length = np.linalg.norm(vectors, axis=1)
    unit = vectors[length > 0] / length[length > 0, None]
    if not len(unit):
        return np.zeros((1, vectors.shape[1]))
    centres = unit[:: max(1, len(unit) // clusters)][:clusters]
    for _ in range(10):
        sums = np.zeros_like(centres)
        np.add.at(sums, (unit @ centres.T).argmax(1), unit)
        size = np.linalg.norm(sums, axis=1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1e-300)[:, None], centres)
    return centres


def shared_list(members: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order in which all ``members`` look at ``rows``, and each row's highest score for a member of length one."""
    sizes, lengths = np.linalg.norm(members, axis=1), np.linalg.norm(rows, axis=1)
    centre = (members / np.maximum(sizes, 1e-300)[:, None]).sum(0)
    centre /= max(np.linalg.norm(centre), 1e-300)
    angle = lambda vectors, size: np.arccos(np.clip(vectors @ centre / np.maximum(size, 1e-300), -1, 1))
    spread = angle(members[sizes > 0], sizes[sizes > 0]).max(initial=0)
    bound = lengths * (np.cos(np.maximum(0, angle(rows, lengths) - spread)) + SLACK)
    order = np.argsort(-bound, kind="stable")
    return order, bound[order]


def walk(
    members: np.ndarray, member_ids: np.ndarray, member_labels: np.ndarray, low: np.ndarray, high: np.ndarray,
    rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, most: int, same_label: bool,
) -> np.ndarray:
    """Rows (member, band, row, score) of the ``most`` highest scores from ``low`` to ``high`` for each member and band.

    Only rows of the same label and another id count, or only those of other labels. Of equal scores the smaller
    id comes first. A band without a highest score that is reached yet goes on until its lower end is certain.
    """
    order, bound = shared_list(members, rows)
    sizes, bands = np.linalg.norm(members, axis=1), low.shape[1]
    if np.abs(members).max(initial=0) * np.abs(rows).max(initial=0) * members.shape[1] >= EXACT:
        raise ValueError("the vectors are too long for exact scores; use a smaller scale")
    held = np.empty((0, 4), np.int64)
    floor = low.copy()  # a score below this doesn't count any more
    at, step, active = 0, 64, np.arange(len(members))
    while at < len(order):
        active = active[(sizes[active, None] * bound[at] >= floor[active]).any(1)]
        if not len(active):
            break
        part = order[at : at + step]
        scores = members[active] @ rows[part].T
        fits = member_labels[active, None] == labels[part]
        fits = fits & (member_ids[active, None] != ids[part]) if same_label else ~fits
        for band in range(bands):
            who, which = np.nonzero(fits & (scores >= floor[active, band, None]) & (scores <= high[active, band, None]))
            new = np.stack([active[who], np.full(len(who), band), part[which], scores[who, which].astype(np.int64)], 1)
            held = np.concatenate([held, new])
        held = held[np.lexsort((ids[held[:, 2]], -held[:, 3], held[:, 1], held[:, 0]))]
        group = held[:, 0] * bands + held[:, 1]
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        place = np.arange(len(held)) - np.repeat(starts, np.diff(starts, append=len(held)))
        last = held[place == most - 1]
        floor[last[:, 0], last[:, 1]] = last[:, 3]
        held = held[place < most]
        at, step = at + step, step * 2
    return held


def _meeting(anchors: DataFrame, rows: DataFrame, most: int, same_label: bool) -> DataFrame:
    """(anchor_id, band, other_id, score, rank) of the best ``most`` rows for each anchor and band.

    ``anchors`` (id, label, vector, low, high, cluster) and ``rows`` (id, label, vector) are stored tables. Groups of
    anchors meet blocks of rows in tasks of bounded size. Large clusters are dealt to several groups.
    """
    sizes = dict(anchors.groupBy("cluster").count().collect())  # at most CLUSTERS rows
    parts = {cluster: -(-size // ANCHORS) for cluster, size in sorted(sizes.items())}
    # Small clusters share a group as long as their anchors fit together.
    first, groups, room = {}, 0, 0
    for cluster, count in parts.items():
        if count > 1 or sizes[cluster] > room:
            groups, room = groups + count, ANCHORS if count == 1 else 0
        first[cluster] = groups - count
        room -= sizes[cluster] if count == 1 else 0
    total = rows.count()
    blocks = max(1, -(-total // ROWS), min(rows.sparkSession.sparkContext.defaultParallelism, total // LEAST_ROWS))
    places = rows.sparkSession.createDataFrame(
        [(cluster, first[cluster], count) for cluster, count in parts.items()], "cluster int, first int, parts int"
    )
    deal = lambda count: F.pmod(F.xxhash64("id"), count).cast("int")
    everywhere = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = anchors.join(F.broadcast(places), "cluster").withColumn("group", F.col("first") + deal(F.col("parts")))
    left = left.drop("first", "parts").withColumn("block", everywhere(blocks))
    right = rows.withColumn("block", deal(F.lit(blocks))).withColumn("group", everywhere(max(1, groups)))

    def work(some: pa.Table, others: pa.Table) -> pa.Table:
        some, others = some.combine_chunks(), others.combine_chunks()
        if not some.num_rows or not others.num_rows:
            return FOUND.empty_table()
        vectors = [table["vector"].combine_chunks() for table in (some, others)]
        vectors = [v.chunk(0) if isinstance(v, pa.ChunkedArray) else v for v in vectors]
        width = max(int(np.diff(v.offsets.to_numpy()).max(initial=0)) for v in vectors)
        members, facing = (matrix(v, width) for v in vectors)
        names = pa.concat_arrays([*some["label"].chunks, *others["label"].chunks]).dictionary_encode().indices.to_numpy()
        ids, other_ids, cluster = some["id"].to_numpy(), others["id"].to_numpy(), some["cluster"].to_numpy()
        low, high = (np.array(some[c].to_pylist(), float).reshape(len(ids), -1) for c in ("low", "high"))
        found = []
        for one in np.unique(cluster):
            own = np.flatnonzero(cluster == one)
            best = walk(members[own], ids[own], names[own], low[own], high[own], facing, other_ids, names[len(ids) :], most, same_label)
            best[:, 0] = own[best[:, 0]]
            found.append(best)
        who, band, which, score = np.concatenate(found).T
        return pa.table([ids[who], band.astype(np.int32), other_ids[which], score], schema=FOUND)

    met = left.groupBy("group", "block").cogroup(right.groupBy("group", "block"))
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "other_id")
    found = met.applyInArrow(work, "anchor_id long, band int, other_id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _clustered(anchors: DataFrame) -> DataFrame:
    """``anchors`` with the number of the cluster that each is in, by centres fitted to a sample."""
    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"]
    vectors = sample.combine_chunks()
    vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
    width = int(np.diff(vectors.offsets.to_numpy()).max(initial=0)) if len(vectors) else 0
    centres = directions(matrix(vectors, width), CLUSTERS) if width else np.zeros((1, 0))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            longest = max(width, int(np.diff(batch["vector"].offsets.to_numpy()).max(initial=0)))
            near = (matrix(batch["vector"], longest)[:, :width] @ centres.T).argmax(1)
            yield batch.append_column("cluster", pa.array(near.astype(np.int32)))

    schema = anchors.withColumn("cluster", F.lit(0)).schema
    return materialize(anchors.mapInArrow(work, schema), "anchors")


def hard_negatives(
    rows: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows whose id is divisible by ``every``. A score is the inner product of two vectors whose
    components are floor(scale * x); higher ones come first, and of equal ones that with the smaller id. The
    positives of an anchor are its first ``positives`` other rows of the same label. For each of them, the first
    ``negatives`` rows of other labels are returned that score at least ``least`` and at most ``most`` percent of it.

    Rows without an id, label or vector, or with a component that is null or not finite, take no part. Of rows that
    repeat an id, the one with the smallest label, then vector, counts. A shorter vector goes on with zeros. An empty
    table gives an empty result, and other columns are ignored.
    """
    usable = materialize(usable_rows(rows, scale, id_col, vector_col, label_col), "usable-vectors")
    anchors = _clustered(usable.where(F.col("id") % every == 0))
    open_end = anchors.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    best = materialize(_meeting(open_end, usable, positives, True), "positives")

    def ends(value: str, missing: float) -> Column:
        one = [F.max(F.when(F.col("rank") == k + 1, F.expr(value))) for k in range(positives)]
        return F.array(*[F.coalesce(end.cast("double"), F.lit(missing)) for end in one])

    # Whole scores at both ends; a positive below zero has none between them.
    bands = best.where("score >= 0").groupBy("anchor_id").agg(
        ends(f"ceil({least} * score / 100.0)", float("inf")).alias("low"),
        ends(f"floor({most} * score / 100.0)", float("-inf")).alias("high"),
    )
    asked = anchors.join(bands, anchors["id"] == bands["anchor_id"]).drop("anchor_id")
    found = _meeting(asked, usable, negatives, False)
    named = best.select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(named, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
