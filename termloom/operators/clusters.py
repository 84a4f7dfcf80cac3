"""Find clusters of teachers, venues and groups that share no booking with the rest of their school."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, explode

from termloom.functions.members import member_ids, member_name, member_target
from termloom.operators.bookings import SCHOOL_KEY
from termloom.operators.graphs import connected_components
from termloom.operators.pieces import MAX_CHUNK_ROWS
from termloom.operators.skew import lookup_join


def find_independent_clusters(
    bookings: DataFrame, max_chunk_rows: int = MAX_CHUNK_ROWS
) -> DataFrame:
    """Return one row per member, with the minimum member and size of its connected component in the booking graph."""
    edges = (
        bookings.select(*SCHOOL_KEY, member_ids().alias("members"))
        .select(
            *SCHOOL_KEY,
            array_min("members").alias("one"),
            explode("members").alias("other"),
        )
        .dropna(subset="other")
        .distinct()
    )
    members = connected_components(edges, SCHOOL_KEY, max_chunk_rows)
    clusters = members.groupBy(*SCHOOL_KEY, "component").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    return lookup_join(members, clusters, [*SCHOOL_KEY, "component"]).select(
        *SCHOOL_KEY,
        member_target(col("node")).alias("target"),
        member_name(col("node")).alias("resource"),
        member_target(col("lowest")).alias("cluster_target"),
        member_name(col("lowest")).alias("cluster_resource"),
        col("size").alias("cluster_size"),
    )
