"""Reports over the catalog: where artists come from, where plays go, how columns depend on others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.dependencies import column_dependencies
from encore.operators.keys import first_per_key
from encore.operators.ordering import top_artist_locations as top_locations
from encore.plans.star import (ARTISTS_FIRST_PER_KEY_SQL, INCREMENTAL, WAREHOUSE,
                               WAREHOUSE_FACT_ROWS_SQL, dim_artists, songs_distinct, warehouse_fact_rows)
from encore.session import ensure_checkpoint_dir, scratch_path
from encore.sinks.files import sink_two_way
from encore.sources.tables import event_log, song_records

TILE_ARTISTS = 50
DEEPEST_TILE = 20


def top_artist_locations(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k locations named by the most warehouse artist rows."""
    return top_locations(dim_artists(song_records(spark, root), WAREHOUSE), k)


def plays_by_artist_origin(fact: DataFrame, artists: DataFrame) -> DataFrame:
    """Fact rows per artist location (one location per artist), most played first.

    Fact rows are counted per artist before the join, so a hot artist's plays reduce to one
    row per task before any shuffle and the join sees one row per artist.
    """
    per_artist = fact.groupBy("artist_id").agg(F.count(F.lit(1)).alias("_n"))
    located = per_artist.join(artists.select("artist_id", "location"), "artist_id")
    return (located.groupBy("location").agg(F.sum("_n").cast("long").alias("plays"))
            .orderBy(F.col("plays").desc(), F.col("location").asc_nulls_first()))


def plays_by_artist_location(spark: SparkSession, root: str) -> DataFrame:
    """Artist locations ranked by the number of warehouse plays of their artists."""
    catalog = song_records(spark, root)
    fact = warehouse_fact_rows(event_log(spark, root), catalog)
    return plays_by_artist_origin(fact, dim_artists(catalog, INCREMENTAL))


def artist_geo_grid(spark: SparkSession, root: str, cell_degrees: float = 10.0) -> DataFrame:
    """Distinct artists per latitude/longitude cell of cell_degrees, for a heat layer."""
    rows = song_records(spark, root).where(
        F.col("artist_id").isNotNull() & F.col("artist_latitude").isNotNull()
        & F.col("artist_longitude").isNotNull())
    return rows.groupBy(
        F.floor(F.col("artist_latitude") / F.lit(cell_degrees)).cast("int").alias("lat_cell"),
        F.floor(F.col("artist_longitude") / F.lit(cell_degrees)).cast("int").alias("lon_cell"),
    ).agg(F.count_distinct("artist_id").alias("artists"))


def grid_line(value: str, low: float, span: float, depth: int) -> Column:
    """Number of the cell that holds a value when [low, low + span] is halved `depth` times.

    The value is compared with the cell's own borders, as the division may round it across one.
    """
    cells, width = 1 << depth, span / (1 << depth)
    guess = F.floor((F.col(value) - low) / width)
    moved = (guess - F.when(F.col(value) < guess * width + low, 1).otherwise(0)
             + F.when(F.col(value) >= (guess + 1) * width + low, 1).otherwise(0))
    return F.least(moved, F.lit(cells - 1)).cast("int")


def crowded_tiles(points: DataFrame, most: int = TILE_ARTISTS, deepest: int = DEEPEST_TILE) -> DataFrame:
    """(depth, lat_cell, lon_cell, artists): map cells, quartered until they hold `most` points at most.

    points has latitude and longitude. They are counted in the smallest cells first, whose counts then
    add up to those of all larger cells; a cell stays whole if it is small enough and the one around it
    is not.
    """
    cells = points.groupBy(grid_line("latitude", -90.0, 180.0, deepest).alias("lat"),
                           grid_line("longitude", -180.0, 360.0, deepest).alias("lon")).agg(
        F.count(F.lit(1)).alias("artists"))
    up = F.lit(deepest) - F.col("depth")
    levels = (cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
              .groupBy("depth", F.call_function("shiftright", "lat", up).alias("lat_cell"),
                       F.call_function("shiftright", "lon", up).alias("lon_cell"))
              .agg(F.sum("artists").alias("artists")).checkpoint())
    divided = levels.where((F.col("artists") > most) & (F.col("depth") < deepest))
    inside = divided.select((F.col("depth") + 1).alias("depth"), F.col("lat_cell").alias("_lat"), F.col("lon_cell").alias("_lon"))
    whole = levels.join(divided, ["depth", "lat_cell", "lon_cell"], "left_anti")
    parts = whole.withColumns({"_lat": F.shiftright("lat_cell", 1), "_lon": F.shiftright("lon_cell", 1)}).join(
        inside, ["depth", "_lat", "_lon"], "left_semi")
    return whole.where("depth = 0").union(parts.select(*whole.columns))


def artist_map_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Artists per map cell, with small cells where artists are many."""
    ensure_checkpoint_dir(spark)
    placed = song_records(spark, root).where(
        F.col("artist_id").isNotNull() & F.col("artist_latitude").between(-90, 90) & F.col("artist_longitude").between(-180, 180)
    ).select("artist_id", "song_file", F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))
    return crowded_tiles(first_per_key(placed, ["artist_id"], ["song_file"], ["latitude", "longitude"]))


def songs_two_way_layout(spark: SparkSession, root: str) -> DataFrame:
    """Store songs so that filters on artist and on year skip files, and show what each file holds."""
    path = scratch_path(spark, "songs-two-way")
    sink_two_way(songs_distinct(spark, root), path, "artist_id", "year")
    files = spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("_file")).agg(
        F.count(F.lit(1)).alias("songs"), *[how(c).alias(f"{name}_{c}") for c in ("artist_id", "year")
                                            for name, how in (("min", F.min), ("max", F.max))])
    # One row per file, so numbering them takes one small task.
    return files.select((F.row_number().over(Window.orderBy("_file")) - 1).alias("file_no"), *files.columns[1:])


def discover_column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which catalog columns determine others, and which identify a record."""
    ensure_checkpoint_dir(spark)
    return column_dependencies(song_records(spark, root).drop("song_file").distinct().checkpoint())


# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB).

ARTIST_MAP_TILES_SQL = """
WITH RECURSIVE a AS (
  SELECT arg_min(struct_pack(y := artist_latitude, x := artist_longitude), song_file) AS p FROM song_records
  WHERE artist_id IS NOT NULL AND artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180
  GROUP BY artist_id),
t AS (
  SELECT 0 AS depth, 0 AS lat_cell, 0 AS lon_cell, p.y AS y, p.x AS x, -90.0::DOUBLE AS south, -180.0::DOUBLE AS west,
         count(*) OVER () AS n FROM a
  UNION ALL
  SELECT depth + 1, 2 * lat_cell + (y >= m)::INT, 2 * lon_cell + (x >= k)::INT, y, x,
         CASE WHEN y >= m THEN m ELSE south END, CASE WHEN x >= k THEN k ELSE west END,
         count(*) OVER (PARTITION BY 2 * lat_cell + (y >= m)::INT, 2 * lon_cell + (x >= k)::INT)
  FROM (SELECT *, south + 90.0 / 2 ** depth AS m, west + 180.0 / 2 ** depth AS k FROM t WHERE n > 50 AND depth < 20))
SELECT depth, lat_cell, lon_cell, count(*) AS artists FROM t WHERE n <= 50 OR depth = 20 GROUP BY ALL
"""

TOP_ARTIST_LOCATIONS_SQL = """
WITH a AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude,
                  artist_longitude
           FROM song_records WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL)
SELECT artist_location AS location, count(*) AS artists FROM a
WHERE artist_location IS NOT NULL
GROUP BY artist_location ORDER BY artists DESC, location ASC LIMIT 20
"""

ARTIST_GEO_GRID_SQL = """
SELECT CAST(floor(artist_latitude / 10.0) AS INTEGER) AS lat_cell,
       CAST(floor(artist_longitude / 10.0) AS INTEGER) AS lon_cell,
       count(DISTINCT artist_id) AS artists
FROM song_records
WHERE artist_id IS NOT NULL AND artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL
GROUP BY 1, 2
"""

PLAYS_BY_ARTIST_LOCATION_SQL = f"""
SELECT a.location, count(*) AS plays
FROM ({WAREHOUSE_FACT_ROWS_SQL}) f JOIN ({ARTISTS_FIRST_PER_KEY_SQL}) a USING (artist_id)
GROUP BY a.location ORDER BY plays DESC, a.location ASC NULLS FIRST
"""
