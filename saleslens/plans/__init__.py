"""Jobs and ready-to-run queries over a data folder."""
