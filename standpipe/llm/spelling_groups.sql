-- The groups of the words in a table or subquery named occurrences.
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 7 GROUP BY word HAVING n >= 2),
deletions AS MATERIALIZED (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)),
pairs (word, other) AS (
    SELECT a.word, b.word FROM deletions a JOIN deletions b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM deletions WHERE rest IN (SELECT word FROM words)
    UNION SELECT rest, word FROM deletions WHERE rest IN (SELECT word FROM words)),
forms AS MATERIALIZED (
    SELECT w.word, w.n, count(o.word) AS n_near,
           CASE WHEN max(o.n) >= 10 * w.n THEN first(o.word ORDER BY o.n DESC, o.word) END AS form,
           CASE WHEN max(o.n) >= 10 * w.n THEN max(o.n) END AS form_n
    FROM words w
    LEFT JOIN pairs p ON p.word = w.word
    LEFT JOIN words o ON o.word = p.other
    GROUP BY w.word, w.n),
walks (word, root, onward) AS (
    SELECT word, word, form FROM forms
    UNION ALL
    SELECT w.word, f.word, f.form FROM walks w JOIN forms f ON f.word = w.onward)
SELECT word, form, root, n, n_near, form_n
FROM forms JOIN walks USING (word)
WHERE onward IS NULL
