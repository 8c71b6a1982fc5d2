"""Reference SQL (DuckDB dialect) for member jobs that need no ZIP reader."""

DUPLICATE_CONTENT_SQL = """
SELECT min(path) AS first_path, max(path) AS last_path, CAST(count(*) AS BIGINT) AS n_copies,
       CAST(any_value(length) AS BIGINT) AS length
FROM archive_files GROUP BY content HAVING count(*) >= 2"""
