"""DuckDB reference queries for the corpus reports that SQL can fully express. Tests compare the reports against them."""

BENCHMARK_CONTAMINATION = r"""
WITH worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'doc' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE kind = 'item' AND len(words) > 0
), windows AS (
    SELECT kind, id, width, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM (SELECT kind, id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
        widths
    WHERE kind = 'doc' OR width = least(n, 13)
    WINDOW ahead AS (PARTITION BY kind, id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
    QUALIFY count(*) OVER ahead = width
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT d.id AS doc_id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS hit
        FROM windows d JOIN windows i USING (phrase) WHERE d.kind = 'doc' AND i.kind = 'item')
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits ON id = hits.doc_id WHERE kind = 'doc'
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, len(listed) AS n, unnest(listed) AS word, unnest(range(len(listed))) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS listed FROM documents)
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER ahead) AS phrase FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, place + 35 <= n AND count(*) OVER (PARTITION BY phrase) > 1 AS repeated FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS MATERIALIZED (
    SELECT part, quality, toxic, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), fates AS (
    SELECT *, coalesce([s FOR s IN range(1, 6) IF contains(failed, filter_order[s])][1], 6) AS removed_at
    FROM judged, orders WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step,
    count(*) FILTER (removed_at > step) AS kept,
    count(*) FILTER (removed_at = step) AS removed,
    count(*) FILTER (removed_at < step AND contains(failed, filter_order[step])) AS redundant,
    count(*) FILTER (failed = filter_order[step]) AS unique_fails,
    count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
    count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley,
    filter_order[step] AS "filter"
FROM fates, range(1, 6) steps(step) GROUP BY part, filter_order, steps.step
"""

# CRC-32 is computed bit by bit, using the reversed polynomial 0xEDB88320.
IMPORTANCE_SAMPLE = r"""
WITH words AS MATERIALIZED (
    SELECT doc_id, in_corpus, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT doc_id, true AS in_corpus, text FROM documents UNION ALL SELECT NULL, false, text FROM benchmark)
), buckets AS MATERIALIZED (
    SELECT word, xor(4294967295, list_reduce(
        [get_bit(bits, xor(place, 7)::INT)::BIGINT FOR place IN range(bit_length(bits))],
        lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384), 4294967295)) % 10000 AS bucket
    FROM (SELECT word, encode(word)::BIT AS bits FROM words GROUP BY word)
), gains AS (
    SELECT bucket,
        floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM (
        SELECT bucket, count(*) FILTER (in_corpus)::DOUBLE AS s, count(*) FILTER (NOT in_corpus)::DOUBLE AS t
        FROM words JOIN buckets USING (word) GROUP BY bucket)
), scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        weight + floor(-1000 * ln(-ln(
            (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296)))::BIGINT AS score
    FROM documents LEFT JOIN (words JOIN buckets USING (word) JOIN gains USING (bucket)) USING (doc_id) GROUP BY doc_id
), placed AS (
    SELECT *, row_number() OVER (ORDER BY n_features < 20, score DESC, doc_id) AS place,
        count(*) FILTER (n_features >= 20) OVER () AS eligible
    FROM scored
)
SELECT doc_id, n_features, weight, score, if(10 * place <= eligible, place, NULL) AS rank FROM placed
"""
