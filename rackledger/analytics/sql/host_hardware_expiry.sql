-- The earliest assumed expiry of each current host's hardware.
-- uses: host_certificate_expiry hardware_assets
SELECT resource_id, name, cluster, count(cs_name) > 0 AS registered,
       min(assumed_hw_expiration_date)::DATE AS expiry_date,
       (expiry_date - DATE '2025-03-10')::INT AS days_left, vms
FROM host_certificate_expiry
LEFT JOIN hardware_assets
       ON cs_type = 'server'
      AND lower(trim(split_part(cs_name, '.', 1), ' ')) = nullif(lower(trim(split_part(name, '.', 1), ' ')), '')
GROUP BY resource_id, name, cluster, vms
