"""K-means clustering of birthplaces into districts, initialized from a fixed grid of centroids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_min, array_position, avg, count, expr
from pyspark.sql.types import DoubleType, IntegerType, LongType

from deedflow.register import limits
from deedflow.register.persons import is_born_in_region, with_birthplace_coordinates
from deedflow.schemas import build_schema
from deedflow.session import cached, create_local_df
from deedflow.sources.folder import read_table

Point = tuple[float, float]

# A 3x4 grid inside the region. MLlib's k-means does not accept custom initial centroids.
INITIAL_CENTROIDS = tuple(
    (limits.LATITUDE_RANGE[0] + row / 21, limits.LONGITUDE_RANGE[0] + column / 19)
    for row in (1, 2, 3)
    for column in (1, 2, 3, 4)
)

DISTRICTS_SCHEMA = build_schema(
    cluster_no=IntegerType(),
    centre_lat=DoubleType(),
    centre_long=DoubleType(),
    person_count=LongType(),
)


def find_districts(
    persons: DataFrame,
    initial_centroids: Sequence[Point] = INITIAL_CENTROIDS,
    iterations: int = 10,
) -> DataFrame:
    """Run k-means and return each cluster's final centroid and its size in the last iteration.

    Only birthplaces inside the region are used. An empty cluster keeps its previous centroid.
    """
    points = (
        with_birthplace_coordinates(persons)
        .filter(is_born_in_region())
        .select("birth_lat", "birth_long")
    )
    centroids, sizes = list(initial_centroids), {}
    with cached(points):
        for _ in range(iterations):
            clusters = points.groupBy(_nearest_centroid(centroids).alias("cluster_no"))
            cluster_stats = clusters.agg(
                avg("birth_lat"), avg("birth_long"), count("*")
            )
            sizes = {}
            for cluster_id, lat, long, size in cluster_stats.collect():
                centroids[cluster_id], sizes[cluster_id] = (lat, long), size
    rows = [
        (cluster_id, *centroid, sizes.get(cluster_id, 0))
        for cluster_id, centroid in enumerate(centroids)
    ]
    return create_local_df(persons.sparkSession, rows, DISTRICTS_SCHEMA)


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the index of the centroid nearest to the birthplace. Ties go to the lowest index."""
    squared_distances_sql = ", ".join(
        f"pow(birth_lat - {lat!r}D, 2) + pow(birth_long - {long!r}D, 2)"
        for lat, long in centroids
    )
    distances = expr(f"array({squared_distances_sql})")
    return array_position(distances, array_min(distances)) - 1


def birthplace_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster birthplaces into twelve districts for reporting by area of origin."""
    return find_districts(read_table(spark, data_dir, "persons"))
