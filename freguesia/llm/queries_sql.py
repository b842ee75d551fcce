"""DuckDB SQL reference implementations for ``queries``, written for clarity rather than scale."""

_WORDS_SQL = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
"""

LANGUAGE_MODEL_SCORES = f"""
WITH texts AS ({_WORDS_SQL}),
padded AS (SELECT doc_id, ['', '', ''] || words AS words FROM texts),
places AS (
    SELECT doc_id, unnest(words[:-3]) AS a, unnest(words[2:-2]) AS b, unnest(words[3:]) AS c FROM padded
),
tokens AS (SELECT * FROM places WHERE c <> ''),
own_3 AS (SELECT doc_id, a, b, c, count(*) AS n FROM places GROUP BY ALL),
own_2 AS (SELECT doc_id, b, c, count(*) AS n FROM places GROUP BY ALL),
own_1 AS (SELECT doc_id, c, count(*) AS n FROM places GROUP BY ALL),
rest_3 AS (SELECT doc_id, a, b, c, sum(n) OVER (PARTITION BY a, b, c) - n AS n FROM own_3),
rest_2 AS (SELECT doc_id, b, c, sum(n) OVER (PARTITION BY b, c) - n AS n FROM own_2),
rest_1 AS (SELECT doc_id, c, sum(n) OVER (PARTITION BY c) - n AS n FROM own_1),
rest_0 AS (SELECT doc_id, greatest(sum(len(words)) OVER () - len(words), 1) AS n FROM texts),
scored AS (
    SELECT t.doc_id, abc.n = 0 AS backs_off, c.n = 0 AS is_unknown, ln(CASE
        WHEN abc.n > 0 THEN abc.n / ab.n
        WHEN bc.n > 0 THEN 0.4 * (bc.n / b.n)
        WHEN c.n > 0 THEN 0.16 * (c.n / rest_0.n)
        ELSE 0.064 * (1 / rest_0.n)
    END) AS log_score
    FROM tokens t
    JOIN rest_3 abc ON abc.doc_id = t.doc_id AND abc.a = t.a AND abc.b = t.b AND abc.c = t.c
    JOIN rest_2 ab ON ab.doc_id = t.doc_id AND ab.b = t.a AND ab.c = t.b
    JOIN rest_2 bc ON bc.doc_id = t.doc_id AND bc.b = t.b AND bc.c = t.c
    JOIN rest_1 b ON b.doc_id = t.doc_id AND b.c = t.b
    JOIN rest_1 c ON c.doc_id = t.doc_id AND c.c = t.c
    JOIN rest_0 ON rest_0.doc_id = t.doc_id
)
SELECT
    doc_id,
    count(scored.log_score) AS n_words,
    count(*) FILTER (backs_off) AS n_backoffs,
    count(*) FILTER (is_unknown) AS n_unknown,
    coalesce(sum(scored.log_score), 0) AS log_score,
    exp(-avg(scored.log_score)) AS perplexity
FROM texts LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""

EMBEDDING_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_cosine_similarity(q.v, c.v) AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id AND len(c.v) = len(q.v)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM pairs
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS ({_WORDS_SQL}),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM overlapping JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
),
reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY ALL
"""
