"""Reports over a landing folder given as `landing_files` / `landing_lines` tables."""
