-- The block storage master without NaN.
SELECT * REPLACE (if(isnan(total_size_tb), NULL, total_size_tb) AS total_size_tb,
                  if(isnan(used_tb), NULL, used_tb) AS used_tb)
FROM san_master
