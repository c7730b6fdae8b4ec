q AS (SELECT quantile_cont(rating, [0, 0.25, 0.5, 0.75]) AS q FROM clean)
SELECT q[1] AS q0, q[2] AS q1, q[3] AS q2, q[4] AS q3 FROM q
