"""DuckDB reference queries for the corpus jobs expressible in SQL. Tests compare the results."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

CONTAMINATION_REPORT = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS size
    FROM benchmark
),
windows AS (
    SELECT item, size, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda place: array_to_string(words[place:place + size - 1], ' '))) AS phrase
    FROM items WHERE size > 0
),
tokens AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM tokens
),
stretches AS (
    SELECT doc_id, place, array_to_string(words[1:size], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
),
hit_words AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS hit
    FROM stretches JOIN windows USING (phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

# DuckDB has no CRC-32 function, so compute it over the id's digits, least significant bit first.
_ID_CRC = """xor(4294967295, list_reduce(
    flatten(list_transform(
        string_split(doc_id::VARCHAR, ''),
        lambda digit: list_transform(range(8), lambda place: (ascii(digit)::BIGINT >> place) & 1))),
    lambda crc, next: xor(crc >> 1, 3988292384 * xor(crc & 1, next)), 4294967295))"""

# All columns of text_probabilities except the suffix tree score.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, {_ID_CRC} % 7 = 2 AS held_out,
           unnest(list_append({_WHITESPACE_WORDS}, ' ')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen + 1), 0) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
