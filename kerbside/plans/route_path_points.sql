-- Route path texts decoded into numbered [lat, lon] points.
WITH p AS (SELECT routename, (dense_rank() OVER (PARTITION BY routename ORDER BY coord) - 1)::INT AS path_no, TRY_CAST(coord AS DOUBLE[][]) AS pts FROM route_paths WHERE coord IS NOT NULL),
v AS (SELECT * FROM p WHERE pts IS NOT NULL AND list_bool_and(list_transform(pts, lambda x: len(x) = 2 AND x[1] IS NOT NULL AND x[2] IS NOT NULL))),
u AS (SELECT routename, path_no, pts, unnest(range(len(pts))) AS seq FROM v)
SELECT routename, path_no, seq::INT AS seq, pts[seq + 1][1] AS lat, pts[seq + 1][2] AS lon FROM u
