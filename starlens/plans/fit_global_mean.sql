SELECT avg(rating) AS mu, count(*) AS n FROM clean
