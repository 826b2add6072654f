"""Brute-force reference implementations of the near-duplicate queries in DuckDB SQL."""

_CONNECTED_COMPONENTS_SQL = """
reached(id, component_id) AS (
    SELECT id, id FROM members
    UNION SELECT links.id, component_id FROM links JOIN reached ON other = reached.id),
components AS (SELECT id, min(component_id) AS component_id FROM reached GROUP BY id)"""

SHINGLE_GROUPS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
members AS (
    SELECT id, list_distinct(list_transform(
        range(greatest(len(words) - 4, least(len(words), 1))),
        lambda n: concat_ws(' ', words[n + 1], words[n + 2], words[n + 3], words[n + 4],
                            words[n + 5]))) AS shingles
    FROM worded),
holdings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM members),
links AS (
    SELECT one.id, two.id AS other FROM holdings one JOIN holdings two USING (shingle)
    GROUP BY one.id, two.id, one.size, two.size
    HAVING 100 * count(*) >= 75 * (one.size + two.size - count(*))),
{_CONNECTED_COMPONENTS_SQL}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM members JOIN components USING (id)"""

COSINE_GROUPS_SQL = f"""
WITH RECURSIVE members AS (SELECT vec_id AS id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings),
usable AS MATERIALIZED (
    FROM members
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
      AND len(list_filter(v, lambda x: x <> 0)) > 0),
links AS (
    SELECT one.id, two.id AS other FROM usable one JOIN usable two ON len(one.v) = len(two.v)
    WHERE one.id <> two.id AND list_cosine_similarity(one.v, two.v) >= 0.9),
{_CONNECTED_COMPONENTS_SQL}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id) GROUP BY id, component_id"""
