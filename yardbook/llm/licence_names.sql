-- The places where the words of a licence family's name stand in a row.
WITH names (phrase, label) AS (
    VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'),
           ('cc by ', 'cc-by'), ('mit license ', 'mit')),
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
onward AS (
    SELECT doc_id, place - 1 AS place,
           concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, '')
               AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
found AS (SELECT doc_id, place, label FROM onward JOIN names ON starts_with(ahead, phrase))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN found USING (doc_id)
GROUP BY doc_id, len(words)
