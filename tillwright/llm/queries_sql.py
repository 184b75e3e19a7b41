"""Brute-force DuckDB SQL implementations of the document and vector similarity joins."""


def _components_sql(table: str, id_col: str) -> str:
    """Build CTEs that compute each row's ``n_links`` and ``component_id`` from the symmetric edges ``links`` (a, b)."""
    return f"""
reached (a, b) AS (SELECT {id_col}, {id_col} FROM {table} UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
components AS (
    SELECT a AS {id_col}, (SELECT count(*) FROM links l WHERE l.a = r.a) AS n_links, min(b) AS component_id
    FROM reached r GROUP BY a)"""


SIMILAR_DOCUMENT_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN generate_series(1, greatest(len(words) - 3, 1))]) AS s
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(s) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (s) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE a <> b AND 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)),
{_components_sql("documents", "doc_id")}
SELECT doc_id, n_shingles, component_id, n_links FROM sizes JOIN components USING (doc_id)"""

SIMILAR_VECTOR_GROUPS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON len(x.v) = len(y.v) AND x.vec_id <> y.vec_id
    WHERE list_cosine_similarity(x.v, y.v) >= 0.9),
{_components_sql("embeddings", "vec_id")}
SELECT *, vec_id = component_id AS kept FROM components"""
