"""Reference DuckDB SQL for the corpus jobs. Columns that depend on a fitted model are omitted."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS weights FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, found.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.weights, found.weights)]), 0)::BIGINT AS score
    FROM vectors query JOIN vectors found ON query.vec_id != found.vec_id WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_WORD_PATTERN}) AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
    FROM words QUALIFY place < n_words OR n_words = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.doc_id, other_id FROM shared
    JOIN sizes one ON one.doc_id = shared.doc_id JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * common >= 80 * (one.n_shingles + other.n_shingles - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

SHARED_LINE_REMOVAL = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines, string_split({_LOWER_TEXT}, chr(10)) AS lowered
    FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place,
        regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line_key
    FROM split
), keys AS (
    SELECT line_key, line_key != '' AND count(DISTINCT doc_id) >= 10 AS goes FROM lines GROUP BY line_key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM lines JOIN keys USING (line_key) GROUP BY doc_id
"""

QUALITY_BASE_COUNTS = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM words QUALIFY place + 7 <= n_words
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS words_covered FROM repeated, range(8) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(words_covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
