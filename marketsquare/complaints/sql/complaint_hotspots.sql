-- uses: clean_rows
WITH RECURSIVE cells AS (
    SELECT complaint_type, floor(x_coord / 500)::BIGINT AS x, floor(y_coord / 500)::BIGINT AS y, count(*) AS n
    FROM clean_rows WHERE x_coord IS NOT NULL AND y_coord IS NOT NULL GROUP BY ALL
), dense AS (
    SELECT * FROM cells WINDOW same_type AS (PARTITION BY complaint_type)
    QUALIFY n * count(*) OVER same_type >= 2 * sum(n) OVER same_type
), reach(complaint_type, x, y, n, to_x, to_y) AS (
    SELECT complaint_type, x, y, n, x, y FROM dense
    UNION
    SELECT reach.complaint_type, reach.x, reach.y, reach.n, dense.x, dense.y
    FROM reach JOIN dense
        ON dense.complaint_type = reach.complaint_type AND abs(dense.x - to_x) <= 1 AND abs(dense.y - to_y) <= 1
)
SELECT complaint_type, lowest[1] AS cell_x, lowest[2] AS cell_y, count(*) AS n_cells, sum(n)::BIGINT AS n
FROM (SELECT complaint_type, x, y, n, min([to_x, to_y]) AS lowest FROM reach GROUP BY ALL)
GROUP BY ALL
