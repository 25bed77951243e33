"""Straightforward DuckDB reference implementations of the corpus queries, used as test oracles."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parsed AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule,
    coalesce(r.verdict, if(p.host = '', 'block', 'allow')) AS verdict
FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, {_WORDS_SQL} AS w FROM (SELECT doc_id, translate(text, {_LOWERCASE_TRANSLATE_ARGS}) AS text FROM documents)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(s) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS k FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * k >= 75 * (a.n + b.n - k)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def _build_covered_words_cte(window_size: int, partition_prefix: str) -> str:
    """Build CTEs that list each `word`, its position `i` and whether a repeated window covers it.

    `partition_prefix` holds extra PARTITION BY columns, with a trailing comma, that limit the scope of repeats.
    """
    return f"""
placed AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i,
        unnest([array_to_string(w[j:j + {window_size - 1}], ' ') FOR j IN range(1, len(w) + 1)]) AS run
    FROM (SELECT doc_id, {_WORDS_SQL} AS w FROM documents)
), repeated AS (
    SELECT *, i + {window_size - 1} <= n AND count(*) OVER (PARTITION BY {partition_prefix} run) > 1 AS repeats FROM placed
), covered AS (
    SELECT doc_id, i, word,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS {window_size - 1} PRECEDING) AS is_covered
    FROM repeated
)"""


REPEATED_PASSAGES = f"""
WITH {_build_covered_words_cte(35, "")}
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_covered) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT is_covered), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

QUALITY_VERDICTS = rf"""
WITH {_build_covered_words_cte(8, "doc_id,")}, by_word AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(word) FILTER (is_covered) AS n_repeat_words
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
), by_text AS (
    SELECT doc_id, len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(t, '\p{{Lu}}')) AS n_capitals,
        len(regexp_extract_all(t, '[^\pL\pM\x20\x09-\x0D]')) AS n_non_letters,
        [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS t FROM documents)
)
SELECT doc_id, n_words, word_chars, n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND 4 * n_symbols <= n_words AND 5 * n_capitals <= 2 * word_chars
        AND 2 * n_non_letters <= word_chars AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 2 * n_dup_lines <= len(lines) AS kept
FROM by_word JOIN by_text USING (doc_id)
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), words AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, p, count(*) AS f
    FROM (SELECT lang, unnest([w[i:i + k - 1] FOR i IN range(1, len(w) - k + 2)]) AS p FROM words, range(1, 6) t(k))
    GROUP BY ALL HAVING f >= 100
), inner_runs AS (
    SELECT lang, f, len(p) AS size, unnest([p[i:i + k - 1] FOR i IN range(1, len(p) - k + 2)]) AS run
    FROM counts, range(2, 5) t(k)
), cuts AS (
    SELECT lang, p, f AS a, unnest(range(1, len(p))) AS k FROM counts c
    WHERE NOT EXISTS (FROM inner_runs o WHERE o.lang = c.lang AND o.run = c.p AND o.size > len(c.p) AND o.f >= c.f)
), weakest AS (
    SELECT c.lang, array_to_string(c.p, ' ') AS phrase, a, one.f AS l, other.f AS r, n,
        (1000::HUGEINT * a * n // (one.f::HUGEINT * other.f))::BIGINT AS score
    FROM cuts c
    JOIN counts one ON one.lang = c.lang AND one.p = c.p[:k]
    JOIN counts other ON other.lang = c.lang AND other.p = c.p[k + 1:]
    JOIN (SELECT lang, sum(len(w))::BIGINT AS n FROM words GROUP BY lang) sizes ON sizes.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.p ORDER BY score, k) = 1
)
SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank
FROM weakest QUALIFY rank <= 2000
"""

SOURCE_DIVERGENCE = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), uses AS MATERIALIZED (
    SELECT doc, lang, source, unnest(terms) AS term FROM docs
), vocabulary AS (
    SELECT lang, term, 1 + 1000000000 * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
), sources AS MATERIALIZED (
    SELECT DISTINCT lang, source FROM docs
), shares AS MATERIALIZED (
    SELECT lang, source, term, q, coalesce(used, 0) AS n,
        1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN vocabulary USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS used FROM uses GROUP BY ALL) USING (lang, source, term)
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT * REPLACE (value::BIGINT AS value),
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""
