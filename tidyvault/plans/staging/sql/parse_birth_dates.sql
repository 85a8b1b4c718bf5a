WITH forms(form_no, pattern, y, m, d) AS (VALUES
    (1, '(\d{4})-(\d\d?)-(\d\d?)(?: (?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?', 1, 2, 3),
    (2, '(\d\d?)\.(\d\d?)\.(\d{4})', 3, 2, 1),
    (3, '(\d\d?)/(\d\d?)/(\d{4})', 3, 2, 1),
    (4, '(\d{4})/(\d\d?)/(\d\d?)', 1, 2, 3),
    (5, '(\d{4})(\d\d)(\d\d)', 1, 2, 3),
    (6, '(\d\d?)/(\d\d?)/(\d{4})', 3, 1, 2),
    (7, '([A-Za-z]{3}) (\d\d?) (\d{4})', 3, 1, 2)
), matches AS (
    SELECT raw_id, form_no, y, m, d,
           string_split(regexp_replace(trim(birth_date, ' '), '^' || pattern || '$', '\1|\2|\3'),
               '|')
               AS part
    FROM raw_customers JOIN forms ON regexp_full_match(trim(birth_date, ' '), pattern)
), readings AS (
    SELECT raw_id, form_no,
           if(form_no = 7,
              list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun',
                             'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(part[m])),
              try_cast(part[m] AS INTEGER)) AS month_no,
           try_cast(part[y] || '-' || month_no || '-' || part[d] AS DATE) AS reading
    FROM matches
    WHERE part[y] <> '0000'
)
SELECT r.raw_id, arg_min(reading, form_no) AS birth_date, min(form_no) AS form_no
FROM raw_customers r LEFT JOIN readings ON readings.raw_id = r.raw_id AND reading IS NOT NULL
GROUP BY r.raw_id
