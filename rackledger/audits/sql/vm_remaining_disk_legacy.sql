-- Free disk space by the old and the corrected rule.
-- uses: resource_lookups
WITH disks AS (
    SELECT DISTINCT run_date, resource_id,
           metrics['guestfilesystem|usage_total'] AS used, metrics['guestfilesystem|capacity_total'] AS capacity
    FROM resource_lookups
    WHERE resource_kind = 'VirtualMachine'
)
SELECT run_date, resource_id,
       round_even((capacity - round_even(used / 1024 * 100, 0) / 100) / 1024 * 100, 0) / 100 AS legacy_remaining_tb,
       round_even((capacity - used) / 1024 * 100, 0) / 100 + 0.0 AS remaining_tb,
       legacy_remaining_tb <> remaining_tb AS differs
FROM disks
WHERE used IS NOT NULL AND capacity IS NOT NULL
