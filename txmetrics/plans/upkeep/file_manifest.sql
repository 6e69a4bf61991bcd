-- Each folder's usable data files, newest first.
WITH files AS (
    SELECT *, starts_with(rel_path, 'part-') AND NOT contains(rel_path, '/') AS is_top_level
    FROM output_files
    WHERE ends_with(rel_path, '.parquet')
), candidates AS (
    SELECT * FROM files WHERE is_top_level
    UNION ALL
    SELECT * FROM files
    WHERE folder NOT IN (SELECT folder FROM files WHERE is_top_level)
        AND NOT contains(folder || '/' || rel_path, '_temporary')
        AND NOT contains(string_split(rel_path, '/')[-1], '.crc')
)
SELECT folder, rel_path, size_bytes, modified_at,
    row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, rel_path) AS recency_rank,
    recency_rank <= CASE WHEN folder = 'recent_transactions' THEN 50
        WHEN folder = 'lifetime' THEN 10
        WHEN starts_with(folder, 'windowed/') THEN 15
        ELSE 30 END AS selected
FROM candidates
WHERE size_bytes >= 64
