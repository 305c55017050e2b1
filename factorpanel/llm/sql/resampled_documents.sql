-- CRC-32 of each distinct word, folded over its bytes with the table of remainders.
WITH remainders AS (
    SELECT list(list_reduce(range(8), lambda r, step: xor(r >> 1, (r & 1) * 3988292384), byte)
                ORDER BY byte) AS crc_table
    FROM range(256) AS bytes(byte)
), words AS (
    SELECT doc_id, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark)
), buckets AS (
    SELECT word, xor(4294967295, list_reduce(
               [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(encode(word)), '..')],
               lambda r, byte: xor(r >> 8, crc_table[(xor(r, byte) & 255) + 1]),
               4294967295)) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM words), remainders
), features AS (
    FROM words JOIN buckets USING (word)
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1e0) * (sum(s) OVER () + 1e4)
                                   / ((s + 1e0) * (sum(t) OVER () + 1e4)))) AS gain
    FROM (SELECT bucket, count(doc_id) AS s, count(*) - s AS t FROM features GROUP BY bucket)
), scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(avg(gain)), 0)::BIGINT AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 5e-1) / 4294967296)))::BIGINT AS score
    FROM documents LEFT JOIN (FROM features JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
)
SELECT *, if(n_features >= 20 AND 10 * row_number() OVER best <= count(*) OVER entrants,
             row_number() OVER best, NULL) AS rank
FROM scored
WINDOW entrants AS (PARTITION BY n_features >= 20),
       best AS (PARTITION BY n_features >= 20 ORDER BY score DESC, doc_id)
