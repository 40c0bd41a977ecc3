"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from firmrisk.llm.quality_rules import ALL_STOP_WORDS

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS levels
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
        list_inner_product(asking.levels, other.levels)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""

QUALITY_VERDICTS = rf"""
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, lang, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS three
    FROM placed
    WINDOW own AS (PARTITION BY row_no ORDER BY place)
), twins AS (
    SELECT row_no, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1
), repeated AS (
    SELECT row_no, count(DISTINCT place + step) AS covered
    FROM twins, range(3) AS steps(step) GROUP BY row_no
), counts AS (
    SELECT doc_id, lang, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        len(list_filter(words, lambda word: lower(word[1]) || word[2:] IN {ALL_STOP_WORDS})) AS stops,
        len(list_filter(lines, lambda line: regexp_matches(line, '^\s*[-*•‣◦]\s'))) AS bullets,
        len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…) *$'))) AS ellipses
    FROM parts LEFT JOIN repeated USING (row_no)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'length', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_words', NULL),
        if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(100 * stops < 3 * n_words AND coalesce(lang, 'en') IN ('en', 'de', 'fr', 'es'),
            'stop_words', NULL),
        if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
        if(10 * bullets > 9 * n_lines, 'bullet_lines', NULL),
        if(10 * ellipses > 3 * n_lines, 'ellipsis_lines', NULL)
    ) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM judged
"""
