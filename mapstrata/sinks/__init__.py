"""Writers for stored tables, layers and exports."""
