"""Jobs that train models on the inventory and the backup log."""
