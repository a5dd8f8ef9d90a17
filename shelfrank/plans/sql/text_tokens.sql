-- The tokens of every distinct text. DuckDB lower-cases letter by letter, so the two mappings that
-- go beyond that, dotted I and final sigma, are spelled out.
WITH texts AS (
    SELECT text FROM raw_texts
    UNION SELECT product_attributes FROM rollup_attributes
    UNION SELECT coalesce(search_term, '') FROM pair_requests
    UNION SELECT coalesce(product_description, '') FROM description_updates
    UNION SELECT ''
),
lowered AS (
    SELECT text, regexp_replace(text, '[ \t\n\v\f\r]+$', '') AS trimmed,
           lower(regexp_replace(replace(trimmed, 'İ', 'i' || chr(775)),
                                '([\p{Lu}\p{Ll}])Σ(\PL|$)', '\1ς\2', 'g')) AS folded
    FROM texts
)
SELECT sha256(text) AS text_id,
       CASE WHEN text <> '' AND trimmed = '' THEN []
            ELSE string_split(regexp_replace(folded, '[\t\n\v\f\r]', ' ', 'g'), ' ') END AS tokens
FROM lowered
