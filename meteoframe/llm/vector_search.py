"""Approximate nearest neighbours by cosine, with a graph index for each shard of the vectors."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.llm import neighbour_graph as graph
from meteoframe.llm.tables import read
from meteoframe.session import written_table

VECTORS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 4096


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite numbers, not all of them zero; repeated ids count once."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
            .where(F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))))


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """One row per distinct vector, with its ``k`` + 1 smallest ids.

    Equal vectors are equally near to everything and ties go to smaller ids,
    so no other id of theirs can be among the ``k`` nearest of another vector.
    """
    kind = dict(vectors.dtypes)["embedding"]

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pd.DataFrame({"key": batch.column("key").to_numpy(), "id": batch.column("vec_id").to_numpy()})
            rows = rows.sort_values(["key", "id"]).drop_duplicates()
            yield batch.take(pa.array(rows.index[rows.groupby("key").cumcount() <= k], pa.int64()))
    keyed = vectors.select(F.xxhash64("embedding").alias("key"), "vec_id", "embedding")
    few = keyed.mapInArrow(smallest, f"key long, vec_id long, embedding {kind}")
    rank = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    return (few.dropDuplicates(["key", "vec_id"]).withColumn("rank", rank).where(F.col("rank") <= k + 1)
            .groupBy("key").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.first("embedding").alias("embedding")))


def build_index(vectors: DataFrame, k: int, per_shard: int = VECTORS_PER_SHARD) -> DataFrame:
    """Every vector in the graph of its shard: one row per shard with flat arrays.

    Shards are drawn by a hash, separately for each number of dimensions.
    """
    nodes = written_table(distinct_vectors(usable(vectors), k).withColumn("dimensions", F.size("embedding")), "vector-nodes")
    shards = max(1, -(-nodes.count() // per_shard))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        original = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        layers = graph.build(_unit(original))
        ids = rows["ids"].to_numpy()
        return pd.DataFrame({
            "dimensions": [original.shape[1]], "shard": [rows["shard"].iloc[0]], "vectors": [original.tobytes()],
            "ids": [np.concatenate(ids).astype(np.int64).tobytes()], "id_counts": [np.array([len(i) for i in ids]).tobytes()],
            "layers": [pickle.dumps([tuple(layer) for layer in layers])]})
    return written_table(
        nodes.withColumn("shard", F.pmod("key", F.lit(shards))).groupBy("dimensions", "shard")
        .applyInPandas(build, "dimensions int, shard long, vectors binary, ids binary, id_counts binary, layers binary"),
        "vector-index")


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, first by their largest component so that squares stay finite."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.sqrt((scaled ** 2).sum(axis=1, keepdims=True))).astype(np.float32)


def _near_one(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled by a power of two, which rounds nothing, so that their squares neither overflow nor vanish."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    query, vectors = _near_one(query), _near_one(vectors)
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors ** 2).sum(axis=1)) * np.sqrt((query ** 2).sum()))


def nearest(index: DataFrame, queries: DataFrame, k: int, per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """The ``k`` nearest indexed vectors found for each query: query_id, rank, vec_id, score.

    A query never finds its own id.  The score is the cosine in double
    precision; ties go to the smaller id.  Blocks of queries meet each shard
    in a task of their own, and each shard returns at most ``k`` per query.
    """
    queries = (usable(queries).dropDuplicates(["vec_id"]).withColumn("dimensions", F.size("embedding")))
    blocks = max(1, -(-queries.count() // per_block))
    shards = index.select("dimensions", F.col("shard").alias("to_shard"))
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).join(shards, "dimensions")
             .select("vec_id", "embedding", *[F.col(c).alias(c) for c in ("dimensions", "to_shard", "block")]))
    stored = index.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))

    def find(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(stored) and len(asked):
            row = stored.iloc[0]
            vectors = np.frombuffer(row["vectors"]).reshape(-1, row["dimensions"])
            ids, counts = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["id_counts"], np.int64)
            first = np.cumsum(counts) - counts
            layers = [graph.Layer(*layer) for layer in pickle.loads(row["layers"])]
            wanted = np.stack(asked["embedding"].to_numpy()).astype(np.float64)
            found = graph.search(_unit(vectors), layers, _unit(wanted))
            for query_id, query, near in zip(asked["vec_id"].tolist(), wanted, found):
                near = near[near >= 0]  # all, as single precision may order close ones otherwise
                score = np.repeat(_cosines(query, vectors[near]), counts[near])
                vec_id = np.concatenate([ids[first[i]:first[i] + counts[i]] for i in near])
                score, vec_id = score[vec_id != query_id], vec_id[vec_id != query_id]
                best = np.lexsort((vec_id, -score))[:k]
                out["query_id"] += [query_id] * len(best)
                out["vec_id"] += vec_id[best].tolist()
                out["score"] += score[best].tolist()
        return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
    found = (stored.groupBy("dimensions", "shard", "block").cogroup(asked.groupBy("dimensions", "to_shard", "block"))
             .applyInPandas(find, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest of all ``embeddings`` for every fiftieth of them."""
    vectors = read(spark, folder, "embeddings")
    return nearest(build_index(vectors, 5), vectors.where("vec_id % 50 = 0"), 5)
