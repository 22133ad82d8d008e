"""Embeddings for all played songs, trained on transitions between consecutive plays."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tunemart.analytics.sessions import count_undirected_transitions
from tunemart.operators.joins import lookup_join
from tunemart.operators.ranking import with_global_row_number
from tunemart.schemas import BIGINT, TEXT, record
from tunemart.session import materialize, materialize_measuring

SONG_VECTOR_SCHEMA = record(
    song_id=TEXT, plays=BIGINT, embedding=ArrayType(FloatType())
)

CONFIDENCE = 10.0
REG_PARAM = 0.1
SEED = 1
SONGS_PER_BLOCK = 100_000


def train_song_vectors(
    plays: DataFrame, dimensions: int = 16, iterations: int = 6
) -> DataFrame:
    """Train unit-length embeddings whose dot product is high for songs played in similar contexts.

    The song co-occurrence matrix is factorised with implicit ALS. Unlike Spark's Word2Vec, ALS keeps the
    vectors distributed across the cluster, so it scales to any catalog size. Each song is also paired with
    itself, so that songs with no transitions still get an embedding.
    """
    counts = (
        plays.dropna(subset="song_id")
        .groupBy("song_id")
        .agg(F.count("*").alias("plays"))
    )
    songs = with_global_row_number(counts, ["song_id"], "number").selectExpr(
        "song_id", "plays", "int(number) AS id"
    )
    songs, stats = materialize_measuring(songs, songs=F.count("*"))
    if not stats["songs"]:
        return songs.select(
            "song_id",
            "plays",
            F.array().cast(SONG_VECTOR_SCHEMA["embedding"].dataType).alias("embedding"),
        )

    pairs = lookup_join(
        count_undirected_transitions(plays, "song_id"),
        songs.selectExpr("song_id AS source", "id AS item"),
        "source",
    )
    pairs = lookup_join(
        pairs, songs.selectExpr("song_id AS target", "id AS user"), "target"
    )
    ratings = pairs.selectExpr("item", "user", "log2(1 + weight) AS rating").union(
        songs.selectExpr("id", "id", "1.0D")
    )
    num_blocks = max(
        plays.sparkSession.sparkContext.defaultParallelism,
        stats["songs"] // SONGS_PER_BLOCK,
    )
    als = ALS(
        rank=dimensions,
        maxIter=iterations,
        implicitPrefs=True,
        alpha=CONFIDENCE,
        regParam=REG_PARAM,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=SEED,
    )
    factors = als.fit(materialize(ratings)).itemFactors
    return (
        songs.join(factors, "id")
        .withColumn(
            "norm",
            F.expr(
                "sqrt(aggregate(features, 0.0D, (total, x) -> total + double(x) * x))"
            ),
        )
        .selectExpr(
            "song_id",
            "plays",
            "transform(features, x -> float(if(norm > 0, x / norm, 0))) AS embedding",
        )
    )
