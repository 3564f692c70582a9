"""Table sources and sinks, and the stored-page card extractor."""

from glowmart.sources.tables import (
    TableStore,
    new_run_folder,
    read_input,
    read_jdbc,
    scratch_root,
    write_jdbc,
)

__all__ = ["TableStore", "new_run_folder", "read_input", "read_jdbc", "scratch_root", "write_jdbc"]
