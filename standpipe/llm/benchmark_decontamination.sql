WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
words AS (SELECT text_no, is_item, id, least(len(words), 10) AS width, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place
          FROM texts),
runs AS (SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place
                                    ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
         FROM words),
windows AS (SELECT id AS item_id, run FROM runs WHERE is_item AND len(run) = width),
starts AS (SELECT text_no, place, run, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS width
           FROM runs WHERE NOT is_item),
hits AS (SELECT text_no, item_id, unnest(range(place, place + len(windows.run))) AS hit
         FROM starts JOIN windows ON starts.run[1:width] = windows.run),
totals AS (SELECT text_no, count(DISTINCT hit) AS n_hit,
                  list_sort(list_distinct(list(item_id::VARCHAR))) AS items
           FROM hits GROUP BY text_no)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (text_no)
WHERE NOT is_item
