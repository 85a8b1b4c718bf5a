WITH later(state_no) AS (VALUES (2), (3))
SELECT later.state_no, s.* EXCLUDE (state_no), sum(if(s.state_no = 1, -1, 1))::BIGINT AS delta
FROM later JOIN customer_states s ON s.state_no IN (1, later.state_no)
GROUP BY ALL
HAVING delta <> 0
