WITH matched AS (
    SELECT raw_id, trim(r.city, ' ') AS typed, count(DISTINCT s.city) AS meanings,
           min(s.city) AS listed
    FROM raw_customers r
    LEFT JOIN city_spellings s
           ON replace(upper(trim(s.spelling, ' ')), 'İ', 'I')
            = replace(upper(trim(r.city, ' ')), 'İ', 'I')
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN coalesce(typed, '') = '' THEN 'MISSING' WHEN meanings = 1 THEN 'MAPPED'
                   WHEN meanings > 1 THEN 'AMBIGUOUS' ELSE 'UNMAPPED' END AS outcome
    FROM matched
)
SELECT raw_id, if(outcome = 'MAPPED', listed, typed) AS city, outcome FROM judged
