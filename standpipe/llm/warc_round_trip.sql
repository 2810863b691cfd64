WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS leader
    FROM pages)
SELECT page_id, payload_bytes,
       -- Every five hexadecimal digits make four letters of base 32.
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                1 + ((('0x' || substr(digits, 1 + place // 4 * 5, 5))::BIGINT >> (15 - place % 4 * 5)) & 31)]
            FOR place IN range(32)], '') AS payload_digest,
       CASE WHEN page_id IS DISTINCT FROM leader THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id IS DISTINCT FROM leader THEN leader END AS refers_to
FROM payloads
