-- The reverse sim of every top-100 index row, 0.0 when the cut removed it.
WITH vec AS (
    SELECT item_id, CAST(features AS DOUBLE[]) AS v,
           sqrt(list_sum(list_transform(CAST(features AS DOUBLE[]), lambda x: x * x))) AS norm
    FROM item_factors
),
nz AS (SELECT * FROM vec WHERE norm > 0),
edges AS (
    SELECT a.item_id, b.item_id AS neighbor_id,
           list_dot_product(a.v, b.v) / (a.norm * b.norm) AS sim
    FROM nz a JOIN nz b ON a.item_id <> b.item_id
    WHERE list_dot_product(a.v, b.v) / (a.norm * b.norm) >= 0.6
),
idx AS (
    SELECT item_id, neighbor_id, sim,
           row_number() OVER (PARTITION BY item_id ORDER BY sim DESC, neighbor_id) AS rnk
    FROM edges
    QUALIFY rnk <= 100
)
SELECT a.item_id, a.neighbor_id, a.sim, coalesce(b.sim, 0.0) AS sim_back
FROM idx a LEFT JOIN idx b ON b.item_id = a.neighbor_id AND b.neighbor_id = a.item_id
