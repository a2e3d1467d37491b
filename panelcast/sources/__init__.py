"""Reading input tables and writing stage tables."""

from panelcast.sources.tables import read_table, scan_panel
from panelcast.sources.stage import StageStore, stage_root

__all__ = ["read_table", "scan_panel", "StageStore", "stage_root"]
