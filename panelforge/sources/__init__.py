"""Reading raw line tables and CSV exports, and storing derived tables."""

from panelforge.sources.tables import (
    PANEL_SEASONS,
    read_line_table,
    season_from_file,
)
from panelforge.sources.store import TableStore

__all__ = ["PANEL_SEASONS", "read_line_table", "season_from_file", "TableStore"]
