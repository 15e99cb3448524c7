"""Writers: Parquet reports, snapshots, text, JDBC tables and stream sinks."""

from tidewater.sinks.files import (sink_parquet, sink_single_file, sink_snapshot,
                                   sink_text, snapshot_folder)
from tidewater.sinks.tables import write_clustered

__all__ = ["sink_parquet", "sink_single_file", "sink_snapshot", "sink_text",
           "snapshot_folder",
           "write_clustered"]
