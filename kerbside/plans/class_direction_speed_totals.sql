-- Mean speed per upper-cased class and direction of passages with a known headway.
SELECT upper(class_name) AS class_name_up, direction_name AS compass_bearing, avg(speed::DOUBLE) AS avg_speed
FROM passages WHERE headway >= 0 GROUP BY ALL
