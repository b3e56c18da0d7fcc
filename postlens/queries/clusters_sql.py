"""DuckDB reference SQL for the cluster queries."""


def nearest_centroids(relation: str) -> str:
    """Build a subquery returning `post_id`, nearest `cluster_id` and `sq_distance` per embedding in `relation`."""
    return f"""(
    SELECT post_id, nearest.* FROM (
        SELECT post_id, (
            SELECT min(struct_pack(
                sq_distance := list_distance(embedding::DOUBLE[], centroid::DOUBLE[]) ** 2, cluster_id))
            FROM cluster_centroids
        ) AS nearest
        FROM (FROM {relation} WHERE embedding IS NOT NULL)
    )
    WHERE nearest IS NOT NULL
)"""


PENDING_ASSIGNMENTS = f"""
SELECT post_id, cluster_id, sq_distance
FROM {nearest_centroids("post_vectors")} ANTI JOIN post_clusters USING (post_id)
"""

REASSIGNED_CLUSTERS = f"""
SELECT post_id, coalesce(n.cluster_id, o.cluster_id) AS cluster_id,
    if(n.post_id IS NULL, assigned_at, TIMESTAMPTZ '2024-01-31 00:00:00+00') AS assigned_at,
    o.cluster_id AS old_cluster_id,
    CASE WHEN n.post_id IS NULL THEN 'kept' WHEN o.post_id IS NULL THEN 'inserted'
        WHEN n.cluster_id = o.cluster_id THEN 'confirmed' ELSE 'moved' END AS action
FROM {nearest_centroids("post_vectors")} n FULL JOIN post_clusters o USING (post_id)
"""

SILHOUETTES = """
WITH points AS (
    SELECT post_id, cluster_id, embedding::DOUBLE[] AS point
    FROM post_vectors JOIN post_clusters USING (post_id) WHERE embedding IS NOT NULL
),
axes AS (
    SELECT cluster_id, axis, avg(value) AS value
    FROM (SELECT cluster_id, unnest(point) AS value, generate_subscripts(point, 1) AS axis FROM points)
    GROUP BY ALL
),
clusters AS (
    SELECT cluster_id, mean, count(*) AS n_posts, avg(list_distance(point, mean) ** 2) AS spread
    FROM points JOIN (SELECT cluster_id, list(value ORDER BY axis) AS mean FROM axes GROUP BY ALL)
    USING (cluster_id) GROUP BY cluster_id, mean
),
distances AS (
    SELECT cluster_id, n_posts, spread,
        (list_distance(point, mean) ** 2 + spread) * n_posts / nullif(n_posts - 1, 0) AS a,
        (SELECT min(list_distance(p.point, other.mean) ** 2 + other.spread)
            FROM clusters other WHERE other.cluster_id <> p.cluster_id) AS b
    FROM points p JOIN clusters USING (cluster_id)
)
SELECT cluster_id, n_posts, spread, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM distances GROUP BY ALL
"""
