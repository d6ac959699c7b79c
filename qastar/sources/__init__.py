"""Sources and sinks: source scans, landing exports, raw loads, schema checks
and the versioned table storage with monthly partitions and sorted files."""
