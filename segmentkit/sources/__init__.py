"""Sources and sinks: declared schemas, table readers, CSV, JDBC and history tables."""

from segmentkit.sources.tables import FrameTables, SourceTables, scratch_path, shared_dir

__all__ = ["FrameTables", "SourceTables", "scratch_path", "shared_dir"]
