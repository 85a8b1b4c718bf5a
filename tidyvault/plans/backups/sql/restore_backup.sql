SELECT *, count(*) AS copies FROM customer_states WHERE state_no IN (1, 2, 3) GROUP BY ALL
