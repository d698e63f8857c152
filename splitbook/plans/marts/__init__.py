"""Jobs that build, write and validate the sales fact table and the date dimension."""
