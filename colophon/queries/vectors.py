"""Queries for name embedding, vector search and clustering."""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators import cleaning, clustering, neighbours
from colophon.operators.matching import drop_noise
from colophon.plans import clusters
from colophon.queries.dump import raw_table
from colophon.sources.folders import workspace
from colophon.sources.tables import read_table

CLOSE_DISTANCE = 0.125
CUT_WEIGHT = 0.3


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_vectors")


def _read_labelled_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clustered_names")


def embed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the dump's clusterable names with the model-free encoder."""
    names = cleaning.count_records_by_name(raw_table(spark, data_dir))
    return clusters.embed_names(spark, names, workspace(spark, "embed"))


def reduce_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the name embeddings to 20 dimensions with UMAP."""
    return clusters.reduce_embeddings(
        spark, _read_vectors(spark, data_dir), workspace(spark, "reduce")
    )


def principal_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project embeddings onto 20 principal components, with their retained and residual norms."""
    return clusters.project_embeddings(
        spark, _read_vectors(spark, data_dir), workspace(spark, "axes")
    )


def approx_nearest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's 15 approximate nearest neighbours; a few per cent are near misses."""
    return neighbours.nearest_names(_read_vectors(spark, data_dir))


def neighbour_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of the approximate nearest neighbour search on a sample of names."""
    return neighbours.neighbour_recall(_read_vectors(spark, data_dir))


def close_vector_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all name pairs with embeddings within ``CLOSE_DISTANCE``, regardless of spelling."""
    return neighbours.close_pairs(_read_vectors(spark, data_dir), CLOSE_DISTANCE)


CLOSE_VECTOR_PAIRS_SQL = f"""
WITH points AS (SELECT literal, embedding::DOUBLE[] AS vector FROM name_vectors)
SELECT a.literal AS name_from, b.literal AS name_to, list_distance(a.vector, b.vector) AS distance
FROM points a JOIN points b ON a.literal < b.literal WHERE distance <= {CLOSE_DISTANCE}
"""


def density_spanning_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the density hierarchy of all names as a spanning tree that can be cut at any weight."""
    vector_space = clustering.NameSpace(_read_vectors(spark, data_dir))
    return vector_space.spanning_tree(clustering.Clustering(reduction=None))


def density_tree_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the density hierarchy at ``CUT_WEIGHT`` to form clusters of at least five names."""
    return clustering.cut_tree(density_spanning_tree(spark, data_dir), CUT_WEIGHT)


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most stable density clusters of the embeddings and label the rest as noise."""
    return clusters.cluster_vectors(
        spark, _read_vectors(spark, data_dir), workspace(spark, "density")
    )


def density_clusters_leaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the leaf density clusters of the embeddings, which give cheaper comparison blocks."""
    work_dir = workspace(spark, "density-leaf")
    return clusters.cluster_vectors(
        spark, _read_vectors(spark, data_dir), work_dir, selection="leaf"
    )


def cluster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the dump's names to comparison blocks by clustering their reduced embeddings."""
    publishers = cleaning.deduplicate_publishers(raw_table(spark, data_dir))
    work_dir = workspace(spark, "cluster")
    return clusters.cluster_names(
        spark, publishers, work_dir, _read_vectors(spark, data_dir)
    )


def tune_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four clustering configurations by comparison count and known-duplicate recall."""
    reviews = read_table(spark, data_dir, "judged_pairs")
    work_dir = workspace(spark, "tune")
    return clusters.tune_clustering(
        spark, _read_vectors(spark, data_dir), reviews, work_dir
    )


def assign_names_to_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unlabelled name with an embedding to a saved cluster, or label it as noise."""
    return clustering.assign_to_clusters(
        _read_vectors(spark, data_dir), _read_labelled_names(spark, data_dir)
    )


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved cluster's size, spread and most central name to help spot low cohesion."""
    clustered = drop_noise(_read_labelled_names(spark, data_dir))
    return clustering.summarize_clusters(clustered, _read_vectors(spark, data_dir))


CLUSTER_SUMMARY_SQL = """
WITH coordinates AS (
    SELECT label, literal, unnest(embedding)::DOUBLE AS x, generate_subscripts(embedding, 1) AS axis
    FROM clustered_names JOIN name_vectors USING (literal)
),
distances AS (
    SELECT literal, sqrt(sum(gap * gap)) AS distance
    FROM (SELECT literal, x - avg(x) OVER (PARTITION BY label, axis) AS gap FROM coordinates)
    GROUP BY literal
)
SELECT label, count(*) AS num_names, count(distance) AS num_vectors,
       avg(distance) AS mean_distance, max(distance) AS max_distance,
       first(literal ORDER BY round(distance, 9), literal) FILTER (distance IS NOT NULL)
           AS central_name
FROM clustered_names LEFT JOIN distances USING (literal) WHERE label <> -1 GROUP BY label
"""


def export_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each saved cluster to its own sorted CSV file and read the files back."""
    return clusters.export_clusters(
        spark, _read_labelled_names(spark, data_dir), workspace(spark, "export")
    )


EXPORT_CLUSTERS_SQL = """
SELECT label, row_number() OVER (PARTITION BY label ORDER BY literal) AS row_no,
       literal, entry_id, pub_omid, pub_cr
FROM clustered_names WHERE label <> -1
"""
