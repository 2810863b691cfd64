WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, is_item, id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS terms
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT DISTINCT true, item_id, text FROM benchmark)),
counts AS MATERIALIZED (
    SELECT text_no, is_item, id, n, term, count(*) AS tf
    FROM (SELECT text_no, is_item, id, len(terms) AS n, unnest(terms) AS term FROM texts)
    GROUP BY ALL),
corpus AS (
    SELECT count(*) AS population, sum(len(terms))::BIGINT AS total
    FROM texts
    WHERE NOT is_item AND len(terms) > 0),
postings AS (
    SELECT text_no, id, term,
           floor(1000 * ln((2 * population + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
           * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * population // total))) AS gain
    FROM counts, corpus
    WHERE NOT is_item),
scores AS (
    SELECT q.text_no, q.id AS item_id, p.id AS doc_id, sum(q.tf * gain)::BIGINT AS score
    FROM counts q JOIN postings p USING (term)
    WHERE q.is_item
    GROUP BY q.text_no, q.id, p.text_no, p.id)
SELECT item_id,
       (row_number() OVER (PARTITION BY text_no ORDER BY score DESC, doc_id NULLS LAST))::INTEGER AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
