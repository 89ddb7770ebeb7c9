-- Condition: the column rings holds a usable shape.
len(rings) > 0
AND NOT list_contains([coalesce(len(ring), 0) = 0 FOR ring IN rings], true)
AND NOT list_contains([coalesce(isfinite(p[1]) AND isfinite(p[2]), false) FOR p IN flatten(rings)], false)
