"""Input tables, landing-folder files, and CSV / JSON exchange formats."""
