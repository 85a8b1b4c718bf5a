-- uses: judged_records
SELECT ['city_domain', 'city', 'domain', 'total'][grouping(city, mail_domain) + 1] AS grain,
       city, mail_domain, count(*) AS row_count, count(reject_reason) AS reject_count,
       count(reject_reason) / count(*) AS reject_rate
FROM (
    SELECT *, CASE WHEN contains(email, '@') THEN string_split(email, '@')[-1] END AS mail_domain
    FROM judged_records
)
GROUP BY CUBE (city, mail_domain)
HAVING count(*) > 0
