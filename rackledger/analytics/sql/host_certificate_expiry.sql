-- The certificate and the guests of each current host.
-- uses: distinct_hosts distinct_vms
SELECT resource_id, name, cluster,
       if(regexp_full_match(cert_end, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'),
          try_strptime(cert_end, '%Y-%m-%dT%H:%M:%SZ')::DATE, NULL) AS cert_end_date,
       (cert_end_date - DATE '2025-03-10')::INT AS days_left,
       (SELECT count(*) FROM distinct_vms
        WHERE run_date = hosts.run_date AND lower(trim(split_part(current_host, '.', 1), ' ')) = hosts.machine) AS vms
FROM distinct_hosts AS hosts
WHERE is_current
