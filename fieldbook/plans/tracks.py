"""Music catalogue: fill missing genres, add release calendar columns, list published
artists and the genres with the most streams.

A track table has track_id, artist_name, genre, release_date (date), status and
stream_count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldbook.functions import first_instant_of_month, parse_date
from fieldbook.operators import rank_by_value, top_n
from fieldbook.session import use_utc
from fieldbook.sources import RawTables, csv_mode, read_raw, read_table, write_table
from fieldbook.sources.schemas import MUSIC_TRACKS as TRACK_SCHEMA

PUBLISHED = "Published"
DEFAULT_GENRE = "Uncategorized"


def type_tracks(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``release_date`` from yyyy-MM-dd; other text gives NULL."""
    return raw.withColumn("release_date", parse_date("release_date", strict=strict))


def load_tracks(
    spark: SparkSession, path: str, fmt: str = "csv", schema: StructType = TRACK_SCHEMA, strict: bool = False
) -> DataFrame:
    """Typed tracks of a file."""
    return type_tracks(read_table(spark, path, schema, fmt, **csv_mode(fmt, strict)), strict)


def fill_missing_genre(tracks: DataFrame) -> DataFrame:
    """NULL genre becomes 'Uncategorized'; empty text stays."""
    return tracks.fillna({"genre": DEFAULT_GENRE})


def add_release_calendar(tracks: DataFrame) -> DataFrame:
    """Add int ``release_year`` and ``release_month`` and timestamp ``release_month_start``."""
    return tracks.withColumns(
        {
            "release_year": F.year("release_date"),
            "release_month": F.month("release_date"),
            "release_month_start": first_instant_of_month("release_date"),
        }
    )


def published_artists(tracks: DataFrame) -> DataFrame:
    """Distinct artists with a Published track, ascending (NULL first)."""
    return (
        tracks.filter(F.col("status") == PUBLISHED)
        .select("artist_name")
        .distinct()
        .orderBy(F.col("artist_name").asc_nulls_first())
    )


def top_genres(tracks: DataFrame, n: int = 3) -> DataFrame:
    """The n genres with the most streams over Published tracks (ties by genre)."""
    totals = (
        fill_missing_genre(tracks)
        .filter(F.col("status") == PUBLISHED)
        .groupBy("genre")
        .agg(F.sum("stream_count").alias("total_streams"))
    )
    return top_n(totals, n, [F.col("total_streams").desc(), F.col("genre").asc()])


def publish_catalogue_refresh(tracks: DataFrame) -> DataFrame:
    """Fill genres, add calendar columns and publish the result as ``track_catalogue``."""
    return write_table(add_release_calendar(fill_missing_genre(tracks)), "track_catalogue")


def artist_leaderboard(tracks: DataFrame) -> DataFrame:
    """Artists ranked by the streams of their Published tracks; exact copies count once.

    Names that differ only in case, or in spaces and tabs, are one artist, shown by the spelling
    with the most streams. Tracks are summed per spelling first, so each artist has few rows.
    """
    artist = F.trim(F.regexp_replace(F.lower("artist_name"), "[ \\t]+", " "))
    published = tracks.filter(F.col("status") == PUBLISHED).distinct()
    spellings = published.groupBy(artist.alias("__artist"), "artist_name").agg(
        F.coalesce(F.sum("stream_count"), F.lit(0)).alias("streams"), F.count(F.lit(1)).alias("tracks")
    )
    best = F.min(F.struct((-F.col("streams")).alias("fewest"), F.col("artist_name").alias("name")))
    artists = spellings.filter(F.col("__artist") != "").groupBy("__artist").agg(
        best["name"].alias("artist_name"),
        F.count(F.lit(1)).alias("spelling_count"),
        F.sum("tracks").alias("track_count"),
        F.sum("streams").alias("total_streams"),
    )
    return rank_by_value(artists.drop("__artist"), "total_streams", "artist_rank", materialize=True)


def ranked_artists(spark: SparkSession, tables: RawTables) -> DataFrame:
    use_utc(spark)
    return artist_leaderboard(read_raw(spark, tables, "music_tracks"))


ARTIST_LEADERBOARD_SQL = """
WITH t AS (SELECT *, trim(regexp_replace(lower(artist_name), '[ \\t]+', ' ', 'g')) AS artist
           FROM (SELECT DISTINCT * FROM music_tracks) WHERE status = 'Published'),
n AS (SELECT artist, artist_name, coalesce(sum(stream_count), 0) AS streams FROM t GROUP BY 1, 2),
b AS (SELECT * FROM n WHERE artist <> ''
      QUALIFY row_number() OVER (PARTITION BY artist ORDER BY streams DESC, artist_name) = 1),
a AS (SELECT artist, count(DISTINCT artist_name) AS spelling_count, count(*) AS track_count,
             coalesce(sum(stream_count), 0)::BIGINT AS total_streams FROM t GROUP BY 1)
SELECT b.artist_name, spelling_count, track_count, total_streams,
       CAST(rank() OVER (ORDER BY total_streams DESC) AS INT) AS artist_rank FROM a JOIN b USING (artist)
"""
