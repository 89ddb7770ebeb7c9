WITH each_ring AS (SELECT record_no, dataset, unnest(rings) AS ring FROM region_shapes WHERE ${has_shape}),
ends AS (SELECT record_no, dataset, unnest(ring)[:2] AS p, unnest(ring[2:] || ring[:1])[:2] AS q FROM each_ring),
sides AS (SELECT DISTINCT record_no, dataset, least(p, q) AS low, greatest(p, q) AS high FROM ends WHERE p != q)
SELECT
    a.record_no AS record_a,
    b.record_no AS record_b,
    dataset,
    count(*) AS n_sides,
    sum(list_distance(low, high)) AS border_m
FROM sides a
JOIN sides b USING (dataset, low, high)
WHERE a.record_no < b.record_no
GROUP BY ALL
