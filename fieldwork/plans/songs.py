"""Songs: correlations, standardisation, artist-grouped splits, top tracks and approximate distinct counts.

The table is the largest and skewed (one artist holds about a tenth of the
rows), so per-group work avoids single-task groups: the artist split needs
only one threshold hash, and top tracks per genre use salted partial top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators import encode
from fieldwork.operators.split import group_split
from fieldwork.operators.topk import top_k_per_group
from fieldwork.sources.tables import read_table

CORR_COLUMNS = ["track_popularity", "danceability", "energy", "key", "loudness", "mode", "speechiness",
                "acousticness", "instrumentalness", "liveness", "valence", "tempo", "duration_ms"]
STANDARDIZED = ["danceability", "energy", "loudness", "tempo"]


def load_songs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "songs")


def song_feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, nulls removed pair by pair.

    Each partition computes masked cross-product sums with NumPy (counts,
    sums, sums of squares and cross products over rows where both columns are
    present); the driver adds the per-partition matrices (13 x 13 each) and
    forms the correlations.
    """
    from fieldwork.operators.profile import pairwise_correlation
    df = load_songs(spark, root).select(*[F.col(c).cast("double").alias(c) for c in CORR_COLUMNS])
    rows = pairwise_correlation(df, CORR_COLUMNS)
    return spark.createDataFrame(rows, "column_a string, column_b string, r double")


def _corr_sql() -> str:
    parts = []
    for a in CORR_COLUMNS:
        for b in CORR_COLUMNS:
            r = "1.0" if a == b else f"corr({a}::DOUBLE, {b}::DOUBLE)"
            parts.append(f"""SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN count(*) >= 2 AND var_pop({a}::DOUBLE) > 0
 AND var_pop({b}::DOUBLE) > 0 THEN {r} END AS r FROM songs WHERE {a} IS NOT NULL AND {b} IS NOT NULL""")
    return "\nUNION ALL\n".join(parts)


CORRELATION_SQL = _corr_sql()


def song_standardization(spark: SparkSession, root: str) -> DataFrame:
    """Sample and population z-scores of four audio features, with statistics from rows that name an artist."""
    df = load_songs(spark, root)
    train = df.where(F.col("track_artist").isNotNull())
    samp = encode.standardize_stats(train, STANDARDIZED, sample=True)
    pop = encode.standardize_stats(train, STANDARDIZED, sample=False)
    distinct = df.dropDuplicates(["track_id", "playlist_id"])

    def z(c, m, s):
        return F.when(F.lit(s).isNotNull() & (F.lit(s) != 0), (F.col(c) - F.lit(m)) / F.lit(s)) if s else F.lit(None).cast("double")

    entries = [F.struct(F.lit(c).alias("feature"), z(c, *samp[c]).alias("z_sample"), z(c, *pop[c]).alias("z_population"))
               for c in STANDARDIZED]
    return distinct.select("track_id", "playlist_id", F.explode(F.array(*entries)).alias("e")) \
        .select("track_id", "playlist_id", "e.feature", "e.z_sample", "e.z_population")


def _standardization_sql() -> str:
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}, stddev_pop({c}) AS p_{c}" for c in STANDARDIZED)
    parts = [f"""SELECT track_id, playlist_id, '{c}' AS feature,
  CASE WHEN s_{c} <> 0 THEN ({c} - m_{c}) / s_{c} END AS z_sample, CASE WHEN p_{c} <> 0 THEN ({c} - m_{c}) / p_{c} END AS z_population
FROM d, st""" for c in STANDARDIZED]
    return (f"WITH st AS (SELECT {stats} FROM songs WHERE track_artist IS NOT NULL), "
            "d AS (SELECT DISTINCT ON (track_id, playlist_id) * FROM songs) " + " UNION ALL ".join(parts))


STANDARDIZATION_SQL = _standardization_sql()


def song_artist_split(spark: SparkSession, root: str, seed: int = 0, train_fraction: float = 0.75) -> DataFrame:
    """Whole artists to 'train' or 'valid'; exactly floor(0.75 G) of the G artists train."""
    df = load_songs(spark, root).where(F.col("track_artist").isNotNull())
    return group_split(df.select("track_id", "playlist_id", "track_artist"), "track_artist", seed, train_fraction)


ARTIST_SPLIT_SQL = """
WITH g AS (SELECT DISTINCT track_artist FROM songs WHERE track_artist IS NOT NULL),
r AS (SELECT track_artist, row_number() OVER (ORDER BY ('0x' || substr(md5('0:' || track_artist), 1, 8))::BIGINT, track_artist) AS rn,
        count(*) OVER () AS n FROM g),
k AS (SELECT track_artist, rn <= CASE WHEN n >= 2 THEN least(greatest(floor(0.75 * n), 1), n - 1) ELSE floor(0.75 * n) END AS tr FROM r)
SELECT s.track_id, s.playlist_id, s.track_artist, CASE WHEN tr THEN 'train' ELSE 'valid' END AS part
FROM songs s JOIN k USING (track_artist)
"""


def top_popular_tracks(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten most popular distinct named tracks of each playlist genre (ties by track id)."""
    df = load_songs(spark, root).where(F.col("track_name").isNotNull()) \
        .select("playlist_genre", "track_id", "track_name", "track_popularity") \
        .dropDuplicates(["playlist_genre", "track_id"])
    top = top_k_per_group(df, ["playlist_genre"], [F.col("track_popularity").desc(), F.col("track_id")], k, "track_id")
    return top.select("playlist_genre", "rank", "track_id", "track_name", "track_popularity")


TOP_TRACKS_SQL = """
WITH d AS (SELECT DISTINCT ON (playlist_genre, track_id) playlist_genre, track_id, track_name, track_popularity
           FROM songs WHERE track_name IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY playlist_genre ORDER BY track_popularity DESC, track_id) AS rank FROM d)
SELECT playlist_genre, rank::INT AS rank, track_id, track_name, track_popularity FROM r WHERE rank <= 10
"""


def song_approx_distinct_counts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct artists, tracks and albums per genre (relative error about ``rsd``)."""
    return load_songs(spark, root).groupBy("playlist_genre").agg(
        F.approx_count_distinct("track_artist", rsd).alias("artists"),
        F.approx_count_distinct("track_id", rsd).alias("tracks"),
        F.approx_count_distinct("track_album_id", rsd).alias("albums"))
