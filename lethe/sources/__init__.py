"""Reading library tables, writing snapshots and exporting change scripts."""
