"""Reading the portal tables, parsing CSV exports, publishing snapshots."""
