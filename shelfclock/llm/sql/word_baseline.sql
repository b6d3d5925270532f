WITH lowered AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS body,
           -- The CRC-32 of the id's digits, bit by bit; 3988292384 is its polynomial.
           xor(4294967295, list_reduce(
               [4294967295] || flatten([[ascii(digit) >> place & 1 FOR place IN range(8)]
                                        FOR digit IN string_split(doc_id::VARCHAR, '')]),
               lambda crc, next_bit: xor(crc >> 1, xor(crc & 1, next_bit) * 3988292384)
           )) % 7 = 2 AS held_out
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(body, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM lowered
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
