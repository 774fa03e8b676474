WITH pairs AS (
    SELECT update_time, lag(cluster) OVER crawls AS from_cluster, cluster AS to_cluster
    FROM {labelled_crawls}
    WINDOW crawls AS (PARTITION BY id ORDER BY update_time)
    QUALIFY row_number() OVER crawls > 1
)
SELECT update_time, from_cluster, to_cluster, count(*) AS places,
    count(*) / sum(count(*)) OVER (PARTITION BY update_time, from_cluster) AS share
FROM pairs
GROUP BY update_time, from_cluster, to_cluster
