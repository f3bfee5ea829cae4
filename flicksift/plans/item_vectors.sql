-- Item factors widened to double, with their Euclidean norms.
SELECT item_id, CAST(features AS DOUBLE[]) AS features,
       sqrt(list_sum(list_transform(CAST(features AS DOUBLE[]), lambda x: x * x))) AS norm
FROM item_factors
