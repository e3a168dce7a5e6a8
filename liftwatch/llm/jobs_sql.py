"""DuckDB reference queries for the corpus jobs, limited to the jobs and columns that can be expressed in SQL."""

_ASCII_LOWER_SQL = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LINE_DEDUP_REPORT = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split),
keyed AS (
    SELECT *, regexp_replace({_ASCII_LOWER_SQL.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (SELECT *, coalesce(doc_id != keeper, false) AS dropped FROM keyed LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size, doc_id = keep_id AS kept,
       sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_ASCII_LOWER_SQL.format("text")} AS lowered FROM documents)
WINDOW equals AS (PARTITION BY lowered)
"""

URL_RULE_VERDICTS = f"""
WITH rules(rule_verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parsed AS (
    SELECT page_id, {_ASCII_LOWER_SQL.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, rule_verdict AS verdict
FROM parsed LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

BASE_NOTICE_PLACES = rf"""
WITH notices(phrase, label) AS (
    VALUES (['under', 'the', 'mit', 'license'], 'mit'), (['apache', 'license', 'version', '2'], 'apache-2'),
           (['cc', 'by', 'nc'], 'cc-by-nc')
),
split AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER_SQL.format("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM words
),
places AS (SELECT doc_id, place, label FROM runs JOIN notices ON word = phrase[1] AND run[:len(phrase)] = phrase)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

# Bitwise CRC-32 using the reflected polynomial.
_CRC32 = """xor(4294967295, list_reduce(
    [get_bit(encode(feature)::BITSTRING, xor(place, 7)::INT)::BIGINT FOR place IN range(8 * strlen(feature))],
    lambda crc, digit: xor(crc >> 1, xor(crc & 1, digit) * 3988292384), 4294967295))"""

IMPORTANCE_SAMPLE = rf"""
WITH texts AS (SELECT doc_id, text, false AS wanted FROM documents UNION ALL SELECT NULL, text, true FROM benchmark),
split AS (
    SELECT doc_id, wanted, regexp_extract_all({_ASCII_LOWER_SQL.format("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
features AS (
    SELECT doc_id, wanted, unnest(words) AS feature FROM split
    UNION ALL SELECT doc_id, wanted, unnest(words[:-2]) || ' ' || unnest(words[2:]) FROM split
),
buckets AS (SELECT feature, {_CRC32} % 10000 AS bucket FROM (SELECT DISTINCT feature FROM features)),
hashed AS (SELECT doc_id, wanted, bucket FROM features JOIN buckets USING (feature)),
counts AS (SELECT bucket, count_if(NOT wanted)::DOUBLE AS s, count_if(wanted)::DOUBLE AS t FROM hashed GROUP BY bucket),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
),
scored AS (
    SELECT doc_id, eligible, count(gain) AS n_features, coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
           ('0x' || sha256('7:' || doc_id)[:8])::BIGINT::DOUBLE AS lot,
           weight + floor(-1000 * ln(-ln((lot + 0.5) / 4294967296)))::BIGINT AS score
    FROM (SELECT doc_id, len(words) >= 20 AS eligible FROM split WHERE NOT wanted)
    LEFT JOIN hashed USING (doc_id) LEFT JOIN gains USING (bucket) GROUP BY doc_id, eligible
)
SELECT doc_id, n_features, weight, score,
       if(eligible AND 4 * row_number() OVER best <= count(*) OVER (PARTITION BY eligible),
          row_number() OVER best, NULL) AS rank
FROM scored WINDOW best AS (PARTITION BY eligible ORDER BY score DESC, doc_id)
"""

SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (2 * sum(source_size) OVER unspent - sum(source_size) OVER () / 2) / sum(weight) OVER unspent AS level
    FROM sources WINDOW unspent AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
