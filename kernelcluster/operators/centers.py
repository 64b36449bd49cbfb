"""Applying stored cluster models (tables of centres) to vectors.

A model is the set of ``centers`` rows sharing a ``model_id``; it applies to
the vectors of its collection. Centres are model-sized: their total size is
measured with one small aggregate before they are collected. Under the bound
the centres travel to the executors inside an Arrow UDF and each batch of
vectors is scored against them with one matrix product per collection. Over
the bound, blocks of vectors meet blocks of centres, and of each meeting only
every vector's best centre goes on. Where all distances or products are wanted,
vectors and centres are joined as rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kernelcluster.functions.vectors import dense_rows
from kernelcluster.sources.tables import cut_lineage

# Largest total size of centres shipped to the executors inside a UDF.
DEFAULT_MAX_MODEL_BYTES = 256 * 1024 * 1024
# Numbers per block of centres, rows per block of vectors, and tasks that share the vectors of one large group.
CENTRE_BLOCK = 1 << 19
VECTOR_BLOCK = 4096
SHARES = 32
# Dense scratch per chunk of rows inside a UDF, in doubles.
CHUNK_DOUBLES = 1 << 22


def distinct_centers(centers: DataFrame) -> DataFrame:
    """Centres with copied rows (same model and cluster) collapsed."""
    return centers.dropDuplicates(["model_id", "cluster"])


def usable_models(centers: DataFrame, collections: DataFrame) -> DataFrame:
    """Centre rows of the models that can be applied.

    A model is usable when all its rows name one catalogued collection and
    every centre is exactly ``num_features`` long.
    """
    rows = distinct_centers(centers).join(
        collections.select("collection_id", "num_features"), "collection_id", "left"
    )
    per_model = Window.partitionBy("model_id")
    fits = F.coalesce(F.size("center") == F.col("num_features"), F.lit(False))
    return (
        rows.withColumn("_ok", F.min(fits.cast("int")).over(per_model))
        .withColumn("_one", F.min("collection_id").over(per_model) == F.max("collection_id").over(per_model))
        .where((F.col("_ok") == 1) & F.col("_one"))
        .select("model_id", "collection_id", "cluster", "center", "num_features")
    )


def finite_models(model_rows: DataFrame) -> DataFrame:
    """The rows of the models whose centres hold finite numbers only."""
    finite = F.forall("center", lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    return model_rows.join(model_rows.where(~finite).select("model_id").distinct(), "model_id", "left_anti").select(
        model_rows.columns)


@dataclass
class ModelBlock:
    """All models of one group key (a collection or a run), stacked."""

    width: int
    model_ids: np.ndarray  # one per model
    clusters: list  # per model: ascending cluster numbers
    matrices: list  # per model: k x width centres in cluster order


def collect_center_rows(model_rows: DataFrame, columns: tuple = ("model_id", "cluster", "center"),
                        max_bytes: int = DEFAULT_MAX_MODEL_BYTES) -> list:
    """Collect centre rows for driver-side iteration state, refusing more than ``max_bytes`` of centres.

    Lloyd passes keep the centres on the driver and broadcast them each pass,
    so their size is measured by one aggregate before anything is collected.
    """
    size = model_rows.agg(F.sum(F.size("center")).alias("cells")).first()["cells"] or 0
    if size * 8 > max_bytes:
        raise ValueError(f"stored centres hold {size} numbers, above the {max_bytes} byte bound for iteration state")
    return model_rows.select(*columns).collect()


def collect_models(model_rows: DataFrame, key: str = "collection_id", max_bytes: int = DEFAULT_MAX_MODEL_BYTES):
    """Collect usable centre rows into ``{key: ModelBlock}``, or None if they exceed ``max_bytes``."""
    size = model_rows.agg(F.sum(F.size("center")).alias("cells")).first()["cells"] or 0
    if size * 8 > max_bytes:
        return None
    rows = model_rows.select(key, "model_id", "cluster", "center").collect()
    grouped: dict = {}
    for r in rows:
        grouped.setdefault(int(r[key]), {}).setdefault(int(r["model_id"]), []).append(
            (int(r["cluster"]), r["center"])
        )
    blocks = {}
    for k, models in grouped.items():
        ids, clusters, mats = [], [], []
        for mid in sorted(models):
            cs = sorted(models[mid], key=lambda t: t[0])
            ids.append(mid)
            clusters.append(np.array([c for c, _ in cs], dtype=np.int32))
            mats.append(np.array([v for _, v in cs], dtype=np.float64))
        blocks[k] = ModelBlock(mats[0].shape[1], np.array(ids, dtype=np.int64), clusters, mats)
    return blocks


def distances_to(centres: np.ndarray):
    """A function that gives the squared Euclidean distances of rows to ``centres``, for use on many matrices.

    Uses ``|x|^2 + |c|^2 - 2 x.c`` after subtracting the centres' mean from
    both sides (distances do not change, cancellation shrinks), clamped at 0.
    Identical centres are scored once, so they tie exactly. A centre that is
    not finite is infinitely far away.
    """
    uniq, inverse = np.unique(centres, axis=0, return_inverse=True)
    finite = np.isfinite(uniq).all(axis=1)
    mu = uniq[finite].mean(axis=0) if finite.any() else 0.0
    plain = len(uniq) == len(centres) and finite.all()
    cc = centres - mu if plain else np.where(finite[:, None], uniq - mu, 0.0)
    lengths, twice = (cc * cc).sum(axis=1), 2.0 * cc.T

    def distances(x: np.ndarray) -> np.ndarray:
        xc = x - mu
        d2 = (xc * xc).sum(axis=1)[:, None] + lengths
        d2 -= xc @ twice
        np.maximum(d2, 0.0, out=d2)
        if plain:
            return d2
        d2[:, ~finite] = np.inf
        return d2[:, inverse.reshape(-1)]

    return distances


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances, rows of ``x`` against rows of ``centres``."""
    return distances_to(centres)(x)


def nearest_centres(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest centre of every row, and the squared distance, summed so that equal rows get equal ones."""
    d2 = squared_distances(x, centres)
    best = np.argmin(d2, axis=1)
    known = np.isfinite(d2[np.arange(len(x)), best])
    gap = np.where(known[:, None], x - np.where(np.isfinite(centres), centres, 0.0)[best], np.inf)
    return best, (gap * gap).sum(axis=1)


def _row_blocks(indices, values, rows, width, dense_input):
    """Yield ``(row_positions, dense_matrix)`` chunks for rows of one group."""
    step = max(1, CHUNK_DOUBLES // max(width, 1))
    for start in range(0, len(rows), step):
        part = rows[start : start + step]
        if dense_input:
            sub = indices.take(pa.array(part))
            flat = pc.list_flatten(sub).to_numpy(zero_copy_only=False).astype(np.float64)
            yield part, flat.reshape(len(part), width)
        else:
            yield part, dense_rows(indices, values, width, part)


def _score_batch(blocks, keys, indices, values, mode, dense_input):
    """Score one Arrow batch; returns the list-of-struct result column."""
    n = len(keys)
    key_np = np.asarray(keys.to_numpy(zero_copy_only=False))
    counts = np.zeros(n, dtype=np.int64)
    plans = []
    valid_rows = ~np.asarray(pc.is_null(indices).to_numpy(zero_copy_only=False))
    for k in np.unique(key_np[valid_rows]) if n else []:
        block = blocks.get(int(k))
        if block is None:
            continue
        rows = np.nonzero((key_np == k) & valid_rows)[0]
        per_row = len(block.model_ids) if mode in ("nearest", "scores") else sum(len(c) for c in block.clusters)
        counts[rows] = per_row
        plans.append((block, rows, per_row))
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(counts, out=offsets[1:])
    total = int(offsets[-1])
    model_col = np.zeros(total, dtype=np.int64)
    cluster_col = np.zeros(total, dtype=np.int32)
    d2_col = np.zeros(total, dtype=np.float64)
    score_off = None
    if mode == "scores":
        entry_k = np.zeros(total, dtype=np.int64)
        for block, rows, per_row in plans:
            ks = np.array([len(c) for c in block.clusters], dtype=np.int64)
            entry_k[(offsets[rows][:, None] + np.arange(per_row)[None, :]).reshape(-1)] = np.tile(ks, len(rows))
        score_off = np.zeros(total + 1, dtype=np.int64)
        np.cumsum(entry_k, out=score_off[1:])
        score_flat = np.zeros(int(score_off[-1]), dtype=np.float64)
    for block, rows, per_row in plans:
        for part, x in _row_blocks(indices, values, rows, block.width, dense_input):
            base = offsets[part]
            slot = 0
            for mid, clusters, mat in zip(block.model_ids, block.clusters, block.matrices):
                kk = len(clusters)
                if mode == "scores":
                    pos = base + slot
                    model_col[pos] = mid
                    where = (score_off[pos][:, None] + np.arange(kk)[None, :]).reshape(-1)
                    score_flat[where] = (x @ mat.T).reshape(-1)
                    slot += 1
                    continue
                if mode == "nearest":
                    best, d2 = nearest_centres(x, mat)
                    pos = base + slot
                    model_col[pos] = mid
                    cluster_col[pos] = clusters[best]
                    d2_col[pos] = d2
                    slot += 1
                else:
                    d2 = squared_distances(x, mat)
                    pos = (base[:, None] + slot + np.arange(kk)[None, :]).reshape(-1)
                    model_col[pos] = mid
                    cluster_col[pos] = np.tile(clusters, len(part))
                    d2_col[pos] = d2.reshape(-1)
                    slot += kk
    off = pa.array(offsets, pa.int32())
    if mode == "scores":
        scores = pa.ListArray.from_arrays(pa.array(score_off, pa.int32()), pa.array(score_flat))
        inner = pa.StructArray.from_arrays([pa.array(model_col), scores], names=["model_id", "scores"])
    else:
        inner = pa.StructArray.from_arrays(
            [pa.array(model_col), pa.array(cluster_col), pa.array(d2_col)], names=["model_id", "cluster", "d2"]
        )
    return pa.ListArray.from_arrays(off, inner)


_RESULT_TYPES = {
    "nearest": "array<struct<model_id:bigint,cluster:int,d2:double>>",
    "distances": "array<struct<model_id:bigint,cluster:int,d2:double>>",
    "scores": "array<struct<model_id:bigint,scores:array<double>>>",
}


def model_scorer(blocks: dict, mode: str, dense_input: bool = False):
    """Arrow UDF ``(key, indices, values)`` or ``(key, features)`` -> scored models.

    ``mode`` is ``nearest`` (one ``(model_id, cluster, d2)`` per model, lowest
    cluster on ties), ``distances`` (one entry per centre) or ``scores`` (dot
    products with each model's centres in cluster order).
    """
    if dense_input:

        @F.arrow_udf(_RESULT_TYPES[mode])
        def score_dense(keys: pa.Array, features: pa.Array) -> pa.Array:
            return _score_batch(blocks, keys, features, None, mode, True)

        return score_dense

    @F.arrow_udf(_RESULT_TYPES[mode])
    def score_sparse(keys: pa.Array, indices: pa.Array, values: pa.Array) -> pa.Array:
        return _score_batch(blocks, keys, indices, values, mode, False)

    return score_sparse


def _explode_scores(df: DataFrame, scored: Column, keep: list) -> DataFrame:
    return df.select(*keep, F.inline(scored))


# --- models too large to ship ----------------------------------------------


def _best_of_blocks(batches):
    """For each meeting of a block of vectors with blocks of centres: the nearest centre of every vector under every model."""
    block, best = None, {}

    def flush():
        for model, (place, cluster, d2) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(place), block)), pa.array(place), pa.array(np.full(len(place), model)), pa.array(cluster), pa.array(d2)],
                names=["block", "place", "model_id", "cluster", "d2"])

    for batch in batches:
        for i in range(batch.num_rows):
            number, model = batch["block"][i].as_py(), batch["model_id"][i].as_py()
            if number != block:
                yield from flush()
                block, best = number, {}
            vectors, centres = batch["vectors"][i].values, batch["centres"][i].values
            clusters = centres.field("cluster").to_numpy()
            order = np.argsort(clusters, kind="stable")
            clusters = clusters[order].astype(np.int32)
            matrix = pc.list_flatten(centres.field("center")).to_numpy(zero_copy_only=False).reshape(len(order), -1)[order]
            place = vectors.field("place").to_numpy()
            before = best.get(model, (place, np.full(len(place), np.iinfo(np.int32).max, np.int32), np.full(len(place), np.inf)))
            _, cluster, nearest = (x.copy() for x in before)
            dense = vectors.type.num_fields == 2
            columns = (vectors.field("features"), None) if dense else (vectors.field("indices"), vectors.field("values"))
            for part, x in _row_blocks(*columns, np.arange(len(place)), matrix.shape[1], dense):
                at, d2 = nearest_centres(x, matrix)
                found = clusters[at]
                nearer = (d2 < nearest[part]) | ((d2 == nearest[part]) & (found < cluster[part]))
                nearest[part], cluster[part] = np.where(nearer, d2, nearest[part]), np.where(nearer, found, cluster[part])
            best[model] = place, cluster, nearest
    yield from flush()


def nearest_by_blocks(vectors: DataFrame, model_rows: DataFrame, key: str, cols: list, dense_features: str | None) -> DataFrame:
    """The nearest centre of every vector under every model of its group, for any number of centres.

    Every block of vectors meets every block of centres of its group once.
    Equal centres are in one block, so that they tie exactly.
    """
    cells = model_rows.agg(F.sum(F.size("center"))).first()[0] or 0
    of = F.pmod(F.xxhash64("center"), F.lit(-(-cells // CENTRE_BLOCK) or 1))
    centres = model_rows.groupBy(key, "model_id", of.alias("of")).agg(F.collect_list(F.struct("cluster", "center")).alias("centres"))
    centres = centres.select(key, "model_id", "centres", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    names = [dense_features] if dense_features else ["indices", "values"]
    # The numbers are not the same once a lost task runs again, so they are kept.
    rows = cut_lineage(vectors.where(F.col(names[0]).isNotNull()).withColumn("place", F.monotonically_increasing_id()))
    block = F.expr(f"place div {VECTOR_BLOCK}")
    fields = [F.col(n).alias("features") for n in names] if dense_features else names
    blocks = rows.groupBy(key, block.alias("block")).agg(F.collect_list(F.struct("place", *fields)).alias("vectors"))
    blocks = blocks.withColumn("share", F.pmod("block", F.lit(SHARES)).cast("int"))
    met = blocks.join(centres, [key, "share"]).select("block", "vectors", "model_id", "centres")
    found = met.mapInArrow(_best_of_blocks, "block long, place long, model_id long, cluster int, d2 double")
    # A block's meetings may be spread over tasks.
    found = found.groupBy("place", "model_id").agg(F.min(F.struct("d2", "cluster")).alias("best"))
    return rows.select("place", *cols).join(found, "place").select(*cols, "model_id", "best.cluster", "best.d2")


def _sql_pairs(vectors: DataFrame, model_rows: DataFrame, key: str, features: str) -> DataFrame:
    """Vector x centre rows of the same group, with dense features."""
    cents = model_rows.select(key, "model_id", "cluster", F.col("center"))
    return vectors.join(cents, key)


def _sql_d2(features: str = "features") -> Column:
    return F.aggregate(
        F.zip_with(F.col(features), F.col("center"), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def _sql_dot(features: str = "features") -> Column:
    return F.aggregate(
        F.zip_with(F.col(features), F.col("center"), lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v
    )


def apply_models(
    vectors: DataFrame,
    model_rows: DataFrame,
    mode: str,
    key: str = "collection_id",
    id_col: str = "vec_id",
    keep: tuple = (),
    dense_features: str | None = None,
    max_bytes: int = DEFAULT_MAX_MODEL_BYTES,
) -> DataFrame:
    """Score vectors against every model of their group.

    ``vectors`` carries ``key``, ``id_col`` and either sparse
    ``indices``/``values`` or a dense array column named by
    ``dense_features``. Returns ``id_col``, ``keep`` columns, ``model_id`` and
    ``cluster``/``d2`` (nearest, distances) or ``scores``.
    """
    cols = [id_col, *keep]
    blocks = collect_models(model_rows, key, max_bytes)
    if blocks is None and mode == "nearest":
        return nearest_by_blocks(vectors, model_rows, key, cols, dense_features)
    if blocks is not None:
        if dense_features:
            udf = model_scorer(blocks, mode, dense_input=True)
            scored = udf(F.col(key), F.col(dense_features))
        else:
            udf = model_scorer(blocks, mode, dense_input=False)
            scored = udf(F.col(key), F.col("indices"), F.col("values"))
        return _explode_scores(vectors, scored, cols)
    if dense_features is None:
        from kernelcluster.functions.vectors import dense_vector

        widths = model_rows.select(key, F.col("num_features")).distinct()
        vectors = vectors.join(widths, key).withColumn(
            "_dense", dense_vector("indices", "values", "num_features")
        )
        dense_features = "_dense"
    pairs = _sql_pairs(vectors.select(key, *cols, dense_features), model_rows, key, dense_features)
    if mode == "scores":
        scored = pairs.withColumn("_s", _sql_dot(dense_features))
        return scored.groupBy(*cols, "model_id").agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("cluster", "_s"))), lambda s: s["_s"]
            ).alias("scores")
        )
    # As in the arrow path, a centre that is not finite is infinitely far away.
    d2 = F.nanvl(_sql_d2(dense_features), F.lit(float("inf")))
    return pairs.select(*cols, "model_id", "cluster", d2.alias("d2"))
