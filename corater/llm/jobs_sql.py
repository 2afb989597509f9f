"""DuckDB SQL equivalents of the corpus job columns that do not depend on a trained model."""

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

LICENSE_PHRASES = rf"""
WITH split AS (
    SELECT doc_id,
           regexp_extract_all({_ASCII_LOWER_SQL.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split),
found AS (
    SELECT doc_id, place,
           CASE WHEN [word, lead(word) OVER text] = ['cc', 'by'] THEN 'cc-by'
                ELSE CASE [word, lead(word) OVER text, lead(word, 2) OVER text]
                    WHEN ['general', 'public', 'license'] THEN 'gpl'
                    WHEN ['all', 'rights', 'reserved'] THEN 'reserved' END END AS label
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id) GROUP BY 1, 2"""

URL_SITE_RULES = f"""
WITH parsed AS (
    SELECT page_id, {_ASCII_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(site, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/'))
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix) GROUP BY ALL"""

QUALITY_COUNTS = r"""
WITH split AS (
    SELECT doc_id, whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS triple
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + shift) AS n FROM repeated, range(3) shifts(shift) GROUP BY 1)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""
