"""Reports built from the published counts for dashboards and lookup clients."""
