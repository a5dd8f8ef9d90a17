-- The Porter2 stem of every distinct token. The columns w0 to w5 are the word after each step, and
-- r1 and r2 are the lengths of the word before its two regions.
WITH marked AS (
    SELECT token,
           regexp_replace(regexp_replace(token, '^\x27', ''), '(^|[aeiouy])y', '\1Y', 'g') AS word
    FROM (SELECT DISTINCT token FROM kept_tokens)
),
regions AS (
    SELECT token, regexp_replace(word, '\x27(s\x27?)?$', '') AS w0,
           length(regexp_extract(word, '^(gener|commun|arsen|.*?[aeiouy][^aeiouy]|.*)')) AS r1,
           r1 + length(regexp_extract(substr(word, r1 + 1), '^(.*?[aeiouy][^aeiouy]|.*)')) AS r2
    FROM marked
),
step_1a AS (
    SELECT *,
           CASE WHEN w0 LIKE '%sses' OR regexp_matches(w0, '..ie[ds]$') THEN left(w0, -2)
                WHEN regexp_matches(w0, 'ie[ds]$|[aeiouy].*[^us]s$') THEN left(w0, -1)
                ELSE w0 END AS w1a
    FROM regions
),
step_1b AS (
    SELECT *,
           CASE WHEN regexp_matches(w1a, 'eed(ly)?$')
                THEN CASE WHEN length(bare) > r1 THEN bare || 'e' ELSE w1a END
                WHEN bare = w1a OR NOT regexp_matches(bare, '[aeiouy]') THEN w1a
                WHEN regexp_matches(bare, '(at|bl|iz)$') THEN bare || 'e'
                WHEN regexp_matches(bare, '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$') THEN left(bare, -1)
                WHEN length(bare) = r1 AND regexp_matches(bare, short_end) THEN bare || 'e'
                ELSE bare END AS w1b
    FROM (
        SELECT *, regexp_replace(w1a, '(ed|ing)(ly)?$', '') AS bare,
               '(^[aeiouy][^aeiouy]|[^aeiouy][aeiouy][^aeiouywxY])$' AS short_end
        FROM step_1a
    )
),
step_1c AS (
    SELECT *, regexp_replace(w1b, '(.[^aeiouy])[yY]$', '\1i') AS w1c,
           regexp_extract(w1c, '(a?tional|[ae]nci|izer|(iz)?ation|ator|alism|(al|iv|bil)iti|'
                               || '(ful|ous|ive)ness|ogi|(ent|al|ous|a?b|ful|less)?li)$') AS s2
    FROM step_1b
),
step_2 AS (
    SELECT *,
           CASE WHEN length(w1c) - length(s2) < r1 THEN w1c
                WHEN s2 IN ('enci', 'anci', 'abli', 'bli') THEN left(w1c, -1) || 'e'
                WHEN s2 = 'ator' THEN left(w1c, -2) || 'e'
                WHEN s2 IN ('ation', 'iviti') THEN left(w1c, -3) || 'e'
                WHEN s2 IN ('ational', 'ization') THEN left(w1c, -5) || 'e'
                WHEN s2 = 'biliti' THEN left(w1c, -5) || 'le'
                WHEN s2 = 'izer' OR w1c LIKE '%logi' THEN left(w1c, -1)
                WHEN s2 IN ('tional', 'entli', 'alli', 'ousli', 'fulli', 'lessli')
                     OR regexp_matches(w1c, '[cdeghkmnrt]li$') THEN left(w1c, -2)
                WHEN s2 IN ('alism', 'aliti') THEN left(w1c, -3)
                WHEN s2 LIKE '%ness' THEN left(w1c, -4)
                ELSE w1c END AS w2
    FROM step_1c
),
step_3 AS (
    SELECT *, regexp_extract(w2, '(a?tional|alize|icate|iciti|ical|ful|ness|ative)$') AS s3,
           CASE WHEN length(w2) - length(s3) < r1 THEN w2
                WHEN s3 = 'ational' THEN left(w2, -5) || 'e'
                WHEN s3 IN ('tional', 'ical') THEN left(w2, -2)
                WHEN s3 IN ('alize', 'icate', 'iciti', 'ful') THEN left(w2, -3)
                WHEN s3 = 'ness' THEN left(w2, -4)
                WHEN s3 = 'ative' AND length(w2) - 5 >= r2 THEN left(w2, -5)
                ELSE w2 END AS w3
    FROM step_2
),
step_4 AS (
    SELECT *,
           regexp_replace(w3, '(al|[ae]nce|er|ic|[ai]ble|ant|(e?m)?ent|ism|ate|iti|ous|i[vz]e|'
                              || '([st])ion)$', '\3') AS root,
           CASE WHEN length(root) >= r2 THEN root ELSE w3 END AS w4
    FROM step_3
),
step_5 AS (
    SELECT token,
           CASE WHEN regexp_matches(w4, '(e|ll)$') AND length(w4) > r2 THEN left(w4, -1)
                WHEN w4 LIKE '%e' AND length(w4) > r1
                     AND NOT regexp_matches(left(w4, -1), short_end) THEN left(w4, -1)
                ELSE w4 END AS w5, w1a
    FROM step_4
),
irregular (token, stem) AS (
    VALUES ('skis', 'ski'), ('skies', 'sky'), ('dying', 'die'), ('lying', 'lie'), ('tying', 'tie'),
           ('idly', 'idl'), ('gently', 'gentl'), ('ugly', 'ugli'), ('early', 'earli'),
           ('only', 'onli'), ('singly', 'singl')
)
SELECT token,
       CASE WHEN length(token) < 3
                 OR token IN ('sky', 'news', 'howe', 'atlas', 'cosmos', 'bias', 'andes') THEN token
            WHEN w1a IN ('inning', 'outing', 'canning', 'herring', 'earring',
                         'proceed', 'exceed', 'succeed') THEN w1a
            ELSE coalesce(irregular.stem, replace(w5, 'Y', 'y')) END AS stem
FROM step_5 LEFT JOIN irregular USING (token)
