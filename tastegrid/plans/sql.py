"""Shared CTEs and SQL expressions for the jobs' DuckDB reference queries."""


def is_valid_vector_sql(vector: str) -> str:
    """Return a SQL predicate that checks a list contains exactly 100 values, all finite."""
    return f"(len({vector}) = 100 AND len([x FOR x IN {vector} IF isfinite(x)]) = 100)"


def initial_vector_sql(side: str, key: str) -> str:
    """Return a SQL expression for an id's deterministic initial vector."""
    digest = f"md5('42:' || {side} || ':' || {key} || ':' || k)"
    return f"[('0x' || left({digest}, 8))::BIGINT / 4294967296 FOR k IN range(100)]"


def _classify_lines_sql(table_name: str, n_fields: int) -> str:
    return rf"""
    SELECT file_name, line_no, fields, CASE
        WHEN line = '' THEN 'blank'
        WHEN len(fields) < {n_fields} THEN 'short'
        WHEN len([f FOR f IN fields IF NOT regexp_full_match(f, '[+-]?[0-9]{{1,18}}')]) > 0
            THEN 'not_integer'
        WHEN fields[1]::BIGINT < 1 OR fields[2]::BIGINT < 1 THEN 'bad_id'
        ELSE 'valid' END AS class
    FROM (
        SELECT *,
            rtrim(regexp_replace(regexp_replace(line_text, '^\x{{FEFF}}', ''), '\r$', ''), chr(9))
                AS line,
            string_split(line, chr(9)) AS fields
        FROM {table_name})"""


# Copy the list, or DuckDB's dot product fails on null elements even in filtered-out rows.
_COPY_FEATURES_SQL = "[x FOR x IN features]"

_SHARED_CTES = f"""
valid AS (FROM rating_log WHERE rating IS NOT NULL AND user_id >= 0 AND item_id >= 0),
usable AS (FROM valid WHERE isfinite(rating) AND abs(rating) >= 1),
latest AS (
    FROM valid QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY batch_no DESC, seq DESC, rating DESC) = 1),
observed AS (FROM latest WHERE isfinite(rating) AND abs(rating) >= 1),
after_each_batch AS (
    SELECT *, lag(rating) OVER (PARTITION BY user_id, item_id ORDER BY batch_no) AS previous
    FROM (
        SELECT user_id, item_id, batch_no, if(isfinite(r) AND abs(r) >= 1, r, NULL) AS rating
        FROM (SELECT *, rating AS r FROM valid)
        QUALIFY row_number() OVER (
            PARTITION BY user_id, item_id, batch_no ORDER BY seq DESC, r DESC) = 1)),
rated_ids AS (
    SELECT side, id, count(*) AS n_ratings, max(batch_no) AS last_batch
    FROM (SELECT 'u' AS side, user_id AS id, batch_no FROM observed
          UNION ALL SELECT 'v', item_id, batch_no FROM observed)
    GROUP BY ALL),
user_means AS (SELECT user_id, avg(rating) AS user_mean FROM observed GROUP BY ALL),
item_means AS (SELECT item_id, avg(rating) AS item_mean FROM observed GROUP BY ALL),
users AS (SELECT user_id, {_COPY_FEATURES_SQL} AS u FROM user_factors WHERE {is_valid_vector_sql("features")}),
items AS (SELECT item_id, {_COPY_FEATURES_SQL} AS v FROM item_factors WHERE {is_valid_vector_sql("features")}),
saved AS (
    SELECT 'u' AS side, user_id AS id, u AS features FROM users
    UNION ALL SELECT 'v', item_id, v FROM items),
offers AS (
    SELECT * REPLACE ({_COPY_FEATURES_SQL} AS features) FROM (
        SELECT 'u' AS side, user_id AS id, batch_no, item_id AS other_id, user_features AS features
        FROM factor_updates
        UNION SELECT 'v', item_id, batch_no, user_id, item_features FROM factor_updates)
    WHERE {is_valid_vector_sql("features")}),
latest_offers AS (
    FROM offers QUALIFY row_number() OVER (
        PARTITION BY side, id ORDER BY batch_no DESC, other_id DESC) = 1),
scored AS (
    SELECT user_id, item_id, rating, list_dot_product(u, v) AS prediction,
        rating - prediction AS err
    FROM eval_ratings JOIN users USING (user_id) JOIN items USING (item_id)
    WHERE isfinite(rating)),
answered AS (
    SELECT q.*, list_dot_product(u, v) AS prediction
    FROM query_log q LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)),
all_scores AS (SELECT user_id, item_id, list_dot_product(u, v) AS score FROM users, items),
unrated_scores AS (FROM all_scores ANTI JOIN observed USING (user_id, item_id)),
top_lists AS (
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS place,
        item_id, score
    FROM unrated_scores QUALIFY place <= 10),
rating_classes AS ({_classify_lines_sql("rating_lines", 3)}),
request_classes AS ({_classify_lines_sql("query_lines", 2)}),
file_ratings AS (
    SELECT file_name, line_no, TRY_CAST(fields[1] AS BIGINT) - 1 AS user_id,
        TRY_CAST(fields[2] AS BIGINT) - 1 AS item_id,
        TRY_CAST(fields[3] AS BIGINT)::DOUBLE AS rating
    FROM rating_classes WHERE class = 'valid')"""


def with_shared_ctes(query: str) -> str:
    """Wrap `query` in a statement that defines the shared CTEs."""
    return f"WITH {_SHARED_CTES}\nFROM ({query})"
