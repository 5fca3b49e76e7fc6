"""Column definitions for the virtual machine and host inventories, in table order.

Sites that use different custom tags or need more attributes can pass their own :class:`InventorySpec`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column

from rackledger.functions.dates import SECONDS_PER_DAY
from rackledger.functions.numbers import (
    BYTES_PER_TB,
    GB_PER_TB,
    KB_PER_GB,
    remaining_capacity,
    round_scaled,
    scale_units,
)
from rackledger.functions.payloads import format_tags
from rackledger.functions.text import last_list_item, short_hostname
from rackledger.sinks.writers import DEFAULT_WIDTH


def _identity(value: Column) -> Column:
    return value


def _divided_by(divisor: int) -> Callable[[Column], Column]:
    return partial(scale_units, divisor=divisor)


@dataclass(frozen=True)
class TextColumn:
    """A string column with a maximum width, read from a property."""

    name: str
    attribute: str
    convert: Callable[[Column], Column] = _identity
    width: int = DEFAULT_WIDTH


@dataclass(frozen=True)
class NumberColumn:
    """A double column parsed from a property, whose value must be a numeric string."""

    name: str
    attribute: str
    convert: Callable[[Column], Column] = _identity


@dataclass(frozen=True)
class MetricColumn:
    """A double column computed from one or more metrics. A missing metric falls back to the matching property."""

    name: str
    attributes: tuple[str, ...]
    convert: Callable[..., Column] = _identity


@dataclass(frozen=True)
class InventorySpec:
    """The definition of a table with one row per listed resource of a single kind.

    Set ``is_rare`` if the kind is a small fraction of all resources, so that it is worth filtering out the other
    resources' responses before decoding.
    """

    table: str
    resource_kind: str
    columns: tuple[TextColumn | NumberColumn | MetricColumn, ...]
    lookup_key: str | None = None
    is_rare: bool = False

    @property
    def widths(self) -> dict[str, int]:
        """The maximum width of each text column."""
        return {
            column.name: column.width
            for column in self.columns
            if isinstance(column, TextColumn)
        }

    def only(self, *names: str) -> InventorySpec:
        """Return a copy with only the given columns, so that unused attributes are pruned."""
        columns_by_name = {column.name: column for column in self.columns}
        return replace(self, columns=tuple(columns_by_name[name] for name in names))


DISK_USED = "guestfilesystem|usage_total"
DISK_CAPACITY = "guestfilesystem|capacity_total"

# Attribute names come from the monitoring service, which reports memory in KB and guest disk sizes in GB.
VMS = InventorySpec(
    table="vm_inventory",
    resource_kind="VirtualMachine",
    columns=(
        TextColumn("vm_name", "config|name"),
        TextColumn("power_state", "summary|runtime|powerState", width=50),
        TextColumn("vcenter_folder", "summary|folder"),
        TextColumn("app_id", "summary|customTag:AppID|customTagValue"),
        TextColumn("vm_hardware_version", "config|version"),
        TextColumn("vm_tools_version", "summary|guest|toolsVersion"),
        TextColumn("operating_system", "summary|guest|fullName"),
        TextColumn("guest_ip_address", "summary|guest|ipAddress"),
        TextColumn("mac_address", "net:4000|mac_address"),
        NumberColumn(
            "memory",
            "config|hardware|memoryKB",
            lambda kilobytes: kilobytes / KB_PER_GB,
        ),
        MetricColumn(
            "memory_utilization", ("mem|consumed_average",), _divided_by(KB_PER_GB)
        ),
        TextColumn("virtual_cpu", "config|hardware|numCpu"),
        TextColumn("cores_per_socket", "config|hardware|numCoresPerSocket", width=50),
        MetricColumn(
            "cpu_usage", ("cpu|usage_average",), partial(round_scaled, places=4)
        ),
        NumberColumn(
            "total_disk_space", "config|hardware|diskSpace", _divided_by(GB_PER_TB)
        ),
        MetricColumn("disk_utilization_tb", (DISK_USED,), _divided_by(GB_PER_TB)),
        MetricColumn(
            "disk_capacity_remaining", (DISK_CAPACITY, DISK_USED), remaining_capacity
        ),
        TextColumn("current_host", "summary|parentHost"),
        TextColumn("cluster", "summary|parentCluster"),
        TextColumn("vcenter", "summary|parentVcenter"),
        TextColumn("datastore", "summary|datastore"),
        TextColumn(
            "ppdm_backup", "summary|customTag:ImageBackup|customTagValue", width=500
        ),
        TextColumn(
            "last_successful_backup", "summary|customTag:LastBackup|customTagValue"
        ),
        TextColumn("vsphere_tags", "summary|tagJson", format_tags, width=500),
    ),
)

HOSTS = InventorySpec(
    table="host_inventory",
    resource_kind="HostSystem",
    lookup_key="sd_name",
    is_rare=True,
    columns=(
        TextColumn("name", "config|name"),
        TextColumn("cert_end", "Certificate Summary|ESXi Host Certificate|End Date"),
        TextColumn("vcenter", "summary|parentVcenter"),
        TextColumn("datacenter", "summary|parentDatacenter"),
        TextColumn("cluster", "summary|parentCluster"),
        TextColumn("mgm_ip", "net|mgmt_address", last_list_item),
        TextColumn("esxi_version", "summary|version"),
        TextColumn("hw_model", "hardware|vendorModel"),
        TextColumn("hw_serial_no", "hardware|serialNumberTag"),
        TextColumn("maintenance_state", "runtime|maintenanceState"),
        TextColumn("connection_state", "runtime|connectionState"),
        NumberColumn(
            "datastore_disk_space", "config|diskSpace", _divided_by(BYTES_PER_TB)
        ),
        TextColumn("socket", "cpu|numCpuSockets"),
        TextColumn("cores", "hardware|cpuInfo|numCpuCores"),
        MetricColumn("vcpu_allocated", ("summary|number_running_vcpus",)),
        MetricColumn("host_cpu_usage_pct", ("cpu|usage_average",), round_scaled),
        NumberColumn("host_memory_gb", "hardware|memorySize", _divided_by(KB_PER_GB)),
        # Despite its name, existing reports expect this column in the service's original unit.
        MetricColumn("memory_allocated_gb", ("mem|granted_average",)),
        MetricColumn("host_mem_usage_pct", ("mem|host_usagePct",), round_scaled),
        MetricColumn("memory_reserved_pct", ("mem|reservedCapacityPct",), round_scaled),
        MetricColumn("memory_overhead", ("mem|overhead_average",)),
        TextColumn("cpu_model", "cpu|cpuModel"),
        MetricColumn(
            "system_uptime_days", ("sys|uptime_latest",), _divided_by(SECONDS_PER_DAY)
        ),
        TextColumn("sd_name", "config|name", short_hostname),
        MetricColumn(
            "disk_utilization", ("diskspace|total_usage",), _divided_by(GB_PER_TB)
        ),
    ),
)
