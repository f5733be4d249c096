"""Writers: the date-partitioned archive, the keyed profile store,
store documents and quarantine tables."""
