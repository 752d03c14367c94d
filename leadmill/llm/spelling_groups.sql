WITH runs AS (
    SELECT unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-zÀ-ÿ]+'
    )) AS word
    FROM documents
),
words AS (SELECT word, count(*) AS n FROM runs WHERE length(word) >= 7 GROUP BY word HAVING n >= 2),
gaps AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
),
pairs AS (
    SELECT a.word, b.word AS near FROM gaps a JOIN gaps b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM gaps
    UNION SELECT rest, word FROM gaps
),
neighbours AS (
    SELECT pairs.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS best, max(n) AS best_n
    FROM pairs JOIN words ON near = words.word
    GROUP BY pairs.word
),
forms AS (
    SELECT word, if(best_n >= 10 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(best_n >= 10 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN neighbours USING (word)
),
roots AS (
    WITH RECURSIVE steps AS (
        SELECT word, word AS root, form AS further FROM forms
        UNION ALL
        SELECT steps.word, further, form FROM steps JOIN forms ON further = forms.word
    )
    SELECT word, root FROM steps WHERE further IS NULL
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
