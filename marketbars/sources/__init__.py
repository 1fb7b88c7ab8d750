"""Reading landing tables and reading/writing the ticker-partitioned stores."""
