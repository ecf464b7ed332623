"""Jobs over a folder of raw tables, and builds that write the warehouse."""
