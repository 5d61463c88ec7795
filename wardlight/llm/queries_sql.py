"""DuckDB SQL for the corpus queries that can be expressed entirely in SQL."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY content)
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

# For each benchmark n-gram size, join all document n-grams of that size against the benchmark n-grams.
BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS MATERIALIZED (
    SELECT item_id, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0),
stretches AS (
    SELECT doc_id, size, unnest(starts) AS start, unnest([words[i:i + size - 1] FOR i IN starts]) AS run
    FROM (SELECT *, range(1, len(words) - size + 2) AS starts
          FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words))),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS hit FROM stretches JOIN windows USING (size, run)),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS hits, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""


def _assign_clusters_sql(centroids_table: str) -> str:
    return f"""
    SELECT vec_id, vector, cluster, centroid,
           list_sum([(two[1] - two[2]) * (two[1] - two[2]) FOR two IN list_zip(vector, centroid)])::BIGINT AS distance
    FROM points, {centroids_table}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1"""


def _update_centroids_sql(centroids_table: str) -> str:
    return f"""
    SELECT cluster, coalesce(mean, centroid) AS centroid
    FROM {centroids_table} LEFT JOIN (
        SELECT cluster, list(((total - (total % size + size) % size) // size)::BIGINT ORDER BY axis) AS mean
        FROM (SELECT cluster, axis, sum(component) AS total, count(*) AS size
              FROM (SELECT cluster, unnest(vector) AS component, unnest(range(64)) AS axis FROM ({_assign_clusters_sql(centroids_table)}))
              GROUP BY cluster, axis)
        GROUP BY cluster) USING (cluster)"""


# Brute-force k-means: every vector is compared with every centroid.
EMBEDDING_CLUSTERS = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
round_0 AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INTEGER AS cluster, vector AS centroid
    FROM points QUALIFY cluster < 40),
{", ".join(f"round_{iteration + 1} AS MATERIALIZED ({_update_centroids_sql(f'round_{iteration}')})" for iteration in range(5))}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM ({_assign_clusters_sql("round_5")})
"""

INFILLING_EXAMPLES = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || substr(sha256('7:' || doc_id), 8 * part + 1, 8))::BIGINT FOR part IN range(4)] AS h
    FROM documents),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(lines[1:low], ''), '') AS head,
           coalesce(array_to_string(lines[low + 1:high], ''), '') AS gap,
           coalesce(array_to_string(lines[high + 1:n], ''), '') AS tail,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn)
SELECT doc_id, n, form,
       CASE WHEN form != 'plain' THEN length(head) END AS prefix_chars,
       CASE WHEN form != 'plain' THEN length(gap) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || gap
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || gap
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""
